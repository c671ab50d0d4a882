"""SQL fragments shared by the reference SQL constants beside each job.

Each job that can be stated in plain SQL carries a ``*_SQL`` constant
written for DuckDB over the same tables registered as views under their own
names. The test suite runs those statements with DuckDB and compares them
with the Spark jobs. These helpers spell the shared definitions once.
"""

from __future__ import annotations


def name_key_sql(x: str) -> str:
    """NFC, collapse white space, trim, lower-case."""
    return f"lower(trim(regexp_replace(nfc_normalize({x}), '\\s+', ' ', 'g')))"


def trim_ws_sql(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def strip_accents_sql(x: str) -> str:
    return f"strip_accents({x})"


def utc_date_sql(ts: str) -> str:
    return f"CAST(epoch_us({ts}) // 86400000000 AS INTEGER) * INTERVAL 1 DAY + DATE '1970-01-01'"


def day_first_sql(x: str) -> str:
    """Trimmed d/M/yyyy text to a date, NULL when unreadable."""
    return (
        f"CASE WHEN regexp_full_match(trim({x}), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime(trim({x}), '%d/%m/%Y') AS DATE) END"
    )


def latest_sql(table: str, keys: list[str], order_by: str, columns: list[str], extra_where: str | None = None) -> str:
    """Per key the row with the greatest ``order_by``, ties broken by the
    other columns in descending order (as the Spark jobs do)."""
    tiebreak = "".join(f", {c} DESC NULLS LAST" for c in columns if c not in keys and c != order_by)
    where = " AND ".join([f"{k} IS NOT NULL" for k in keys] + ([extra_where] if extra_where else []))
    return (
        f"SELECT {', '.join(columns)} FROM (SELECT {', '.join(columns)}, row_number() OVER "
        f"(PARTITION BY {', '.join(keys)} ORDER BY {order_by} DESC NULLS LAST{tiebreak}) AS _rn "
        f"FROM {table} WHERE {where}) AS _l WHERE _rn = 1"
    )


APPOINTMENT_COLUMNS = ["id", "price", "description", "nome_medico", "data_agendada", "created_at", "_loaded_at"]
CURRENT_APPOINTMENTS_SQL = latest_sql("bronze_agenda_medica", ["id"], "_loaded_at", APPOINTMENT_COLUMNS)
PATIENT_COLUMNS = [
    "id", "uf", "cpf", "rua", "nome", "email", "bairro", "cidade", "numero", "telefone",
    "created_at", "data_nascimento", "_loaded_at",
]
CURRENT_PATIENTS_SQL = latest_sql("bronze_cadastro_cliente", ["id"], "_loaded_at", PATIENT_COLUMNS)
DOCTOR_COLUMNS = ["id", "nome", "area_atuacao", "created_at", "_loaded_at"]
CURRENT_DOCTORS_SQL = latest_sql("bronze_cadastro_profissional", ["id"], "_loaded_at", DOCTOR_COLUMNS)
POSTING_COLUMNS = [
    "id", "nome_da_vaga", "nome_da_empresa", "data_publicada", "numero_de_vagas", "quantidade_vagas",
    "senioridade", "formato_disponibilidade", "area_de_atuacao", "cidade", "regiao", "logo_da_empresa",
    "saber_mais", "created_at", "_scrape_run",
]
LATEST_POSTINGS_SQL = latest_sql("bronze_scraping_empregos_jgua", ["id"], "created_at", POSTING_COLUMNS)
