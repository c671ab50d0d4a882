"""Column maps, table schemas and contracts of the warehouse, held as data.

The employee registry API sends records keyed by display labels. The bronze
load renames 43 of them to snake_case columns and drops 17 more; together
they are the 60 labels the loader knows.
"""

from __future__ import annotations

# Display label -> bronze column, in the loader's order (43 renames).
EMPLOYEE_LABELS: dict[str, str] = {
    "_RowNumber": "index",
    "Row ID": "id",
    "Nome": "nome",
    "RG": "rg",
    "CPF": "cpf",
    "Coordenador": "coordenador",
    "Senioridade": "senioridade",
    "Classificação": "classificacao",
    "Tipo Contratação": "tipo_de_contratacao",
    "Área": "area",
    "Indicado Por": "indicado_por",
    "Gênero": "genero",
    "Restrições/Observações": "observacoes",
    "Telefone": "telefone",
    "Telefone 2": "telefone_2",
    "Data de Nascimento": "data_de_nascimento",
    "Data Aceite": "data_aceite",
    "Início da Jornada": "inicio_da_jornada",
    "Fim da Jornada": "fim_da_jornada",
    "Idade": "idade",
    "Bairro": "bairro",
    "Endereço": "endereco",
    "Número": "numero",
    "CEP": "cep",
    "Cidade": "cidade",
    "Estado": "estado",
    "CNPJ": "cnpj",
    "Nome da Empresa": "nome_da_empresa",
    "Tam. Camiseta": "tam_camiseta",
    "Filhos": "filhos",
    "Quantos?": "quantos",
    "Entrevistador RH": "entrevistador_rh",
    "Entrevistador Técnico": "entrevistador_tecnico",
    "Status": "status",
    "Motivo do Status": "motivo_do_status",
    "Motivo Saída": "motivo_da_saida",
    "E-mail": "email",
    "Função": "funcao",
    "Foto": "foto",
    "Gerente": "gerente",
    "Age": "age",
    "QuantidadeDias": "tempo_de_empresa_em_dias",
    "Tempo de Empresa": "tempo_de_empresa",
}

# Labels the load drops (history, badge and helper fields), in the loader's
# order; "_c0" is the row index of a CSV staged with one, not an API label.
EMPLOYEE_DROPPED_LABELS: list[str] = [
    "Ações",
    "Complemento",
    "Crachá",
    "Observação/Anotações",
    "CPF_Mask",
    "Ausências",
    "Histórico 1:1",
    "Soft Skills",
    "Aniversário?",
    "Histórico Coordenação",
    "Histórico Áreas",
    "Histórico de Ocorrências",
    "Exceções de Apontamento",
    "Weeklys",
    "Histórico Funções",
    "Aniversariantes do mês",
    "Mês de aniversário",
]
STAGED_INDEX_COLUMN = "_c0"

KNOWN_LABELS: list[str] = list(EMPLOYEE_LABELS) + EMPLOYEE_DROPPED_LABELS

# The bronze employee table: 44 columns in order (5 integer, 39 text).
EMPLOYEE_COLUMNS: list[tuple[str, str]] = [
    ("index", "bigint"),
    ("id", "string"),
    ("nome", "string"),
    ("coordenador", "string"),
    ("senioridade", "string"),
    ("classificacao", "string"),
    ("tipo_de_contratacao", "string"),
    ("area", "string"),
    ("indicado_por", "string"),
    ("genero", "string"),
    ("observacoes", "string"),
    ("telefone", "string"),
    ("telefone_2", "string"),
    ("data_de_nascimento", "string"),
    ("data_aceite", "string"),
    ("inicio_da_jornada", "string"),
    ("fim_da_jornada", "string"),
    ("idade", "bigint"),
    ("estado", "string"),
    ("cidade", "string"),
    ("bairro", "string"),
    ("endereco", "string"),
    ("numero", "string"),
    ("cep", "string"),
    ("rg", "string"),
    ("cpf", "string"),
    ("cnpj", "string"),
    ("nome_da_empresa", "string"),
    ("tam_camiseta", "string"),
    ("filhos", "string"),
    ("quantos", "bigint"),
    ("entrevistador_rh", "string"),
    ("entrevistador_tecnico", "string"),
    ("status", "string"),
    ("motivo_do_status", "string"),
    ("motivo_da_saida", "string"),
    ("email", "string"),
    ("funcao", "string"),
    ("cat_pag", "string"),
    ("foto", "string"),
    ("gerente", "string"),
    ("age", "bigint"),
    ("tempo_de_empresa", "string"),
    ("tempo_de_empresa_em_dias", "bigint"),
]

EMPLOYEE_TABLE = "bronze.bronze_cadastro_funcionarios"

# Bronze sources of the dbt-style models.
APPOINTMENTS = "bronze_agenda_medica"
PATIENTS = "bronze_cadastro_cliente"
DOCTORS = "bronze_cadastro_profissional"
POSTINGS = "bronze_scraping_empregos_jgua"
API_RESPONSES = "api_responses"
MODEL_NODES = "model_nodes"
BRONZE_SOURCES = [APPOINTMENTS, PATIENTS, DOCTORS, POSTINGS]

# Silver views: source, view name, columns in view order.
SILVER_COLUMNS: dict[str, list[str]] = {
    APPOINTMENTS: ["id", "price", "description", "nome_medico", "data_agendada", "created_at"],
    PATIENTS: [
        "id", "uf", "cpf", "rua", "nome", "email", "bairro", "cidade",
        "numero", "telefone", "created_at", "data_nascimento",
    ],
    DOCTORS: ["id", "nome", "area_atuacao", "created_at"],
    POSTINGS: [
        "id", "nome_da_vaga", "nome_da_empresa", "data_publicada",
        "numero_de_vagas", "quantidade_vagas", "senioridade",
        "formato_disponibilidade", "area_de_atuacao", "cidade", "regiao",
        "logo_da_empresa", "saber_mais", "created_at",
    ],
}
SILVER_VIEWS: dict[str, str] = {
    APPOINTMENTS: "silver_agenda_medica",
    PATIENTS: "silver_cadastro_cliente",
    DOCTORS: "silver_cadastro_medico",
    POSTINGS: "silver_empregos_jaragua_do_sul",
}

# Gold projections: silver column -> gold column, in gold order.
GOLD_APPOINTMENTS: list[tuple[str, str]] = [
    ("id", "id"),
    ("price", "preco"),
    ("description", "descricao"),
    ("nome_medico", "nome_do_medico"),
    ("data_agendada", "data_do_agendamento"),
    ("created_at", "criado_em"),
]
GOLD_PATIENTS: list[tuple[str, str]] = [
    ("id", "id"),
    ("nome", "nome"),
    ("data_nascimento", "data_nascimento"),
    ("cpf", "cpf"),
    ("telefone", "telefone"),
    ("email", "email"),
    ("rua", "rua"),
    ("numero", "numero"),
    ("bairro", "bairro"),
    ("cidade", "cidade"),
    ("uf", "uf"),
    ("created_at", "criado_em"),
]
GOLD_DOCTORS: list[tuple[str, str]] = [
    ("id", "id"),
    ("nome", "nome"),
    ("area_atuacao", "area_de_atuacao"),
    ("created_at", "criado_em"),
]

# Declared contracts of the gold tables: column -> type, in contract order.
PATIENTS_CONTRACT: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("nome", "string"),
    ("data_nascimento", "date"),
    ("cpf", "string"),
    ("telefone", "string"),
    ("email", "string"),
    ("rua", "string"),
    ("numero", "string"),
    ("bairro", "string"),
    ("cidade", "string"),
    ("uf", "string"),
    ("criado_em", "timestamp"),
]
DOCTORS_CONTRACT: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("nome", "string"),
    ("area_de_atuacao", "string"),
    ("criado_em", "timestamp"),
]
POSTINGS_CONTRACT: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("nome_da_vaga", "string"),
    ("nome_da_empresa", "string"),
    ("data_publicada", "date"),
    ("numero_de_vagas", "string"),
    ("quantidade_vagas", "bigint"),
    ("senioridade", "string"),
    ("formato_disponibilidade", "string"),
    ("area_de_atuacao", "string"),
    ("cidade", "string"),
    ("regiao", "string"),
    ("logo_da_empresa", "string"),
    ("saber_mais", "string"),
    ("created_at", "timestamp"),
]

# Gold tables: model name -> (database.alias)
GOLD_TABLES: dict[str, str] = {
    "agenda_medica": "gold.agenda_medica",
    "cadastro_cliente": "gold.cadastro_cliente",
    "cadastro_medicos": "gold.cadastro_medicos",
    "empregos_jaragua": "gold.empregos_jaragua_do_sul",
}
