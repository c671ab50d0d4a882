"""Patient registry jobs: current state, tax-id checks, contact quality,
de-duplication, history and shareable extracts.

The *current* patients are, per id, the bronze row with the greatest
``_loaded_at`` (:func:`current_patients`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from camadas.functions.dates import utc_iso, utc_month
from camadas.functions.identity import (
    cpf_digits,
    cpf_status,
    cpf_stripped,
    cpf_valid_digits,
    email_clean,
    email_domain,
    email_has_one_at,
    email_is_valid,
    phone_digits,
)
from camadas.functions.text import blank_to_null, collapse_spaces, name_key, plain_key, strip_accents, trim_ws
from camadas.operators.dedup import latest_per_key
from camadas.operators.merge import merge_latest, scd2_merge, state_suffix
from camadas.operators.projection import select_aliased
from camadas.operators.quality import check_contract
from camadas.operators.similarity import similar_pairs
from camadas.operators.sinks import materialize_table
from camadas.plans import schemas as S
from camadas.plans.reference_sql import CURRENT_PATIENTS_SQL as _CUR
from camadas.plans.reference_sql import name_key_sql as _nk
from camadas.plans.reference_sql import trim_ws_sql as _tw
from camadas.sources.bronze import read_source

# Brazilian states: accent-free upper-case name -> two-letter code.
STATE_CODES: dict[str, str] = {
    "ACRE": "AC",
    "ALAGOAS": "AL",
    "AMAPA": "AP",
    "AMAZONAS": "AM",
    "BAHIA": "BA",
    "CEARA": "CE",
    "DISTRITO FEDERAL": "DF",
    "ESPIRITO SANTO": "ES",
    "GOIAS": "GO",
    "MARANHAO": "MA",
    "MATO GROSSO": "MT",
    "MATO GROSSO DO SUL": "MS",
    "MINAS GERAIS": "MG",
    "PARA": "PA",
    "PARAIBA": "PB",
    "PARANA": "PR",
    "PERNAMBUCO": "PE",
    "PIAUI": "PI",
    "RIO DE JANEIRO": "RJ",
    "RIO GRANDE DO NORTE": "RN",
    "RIO GRANDE DO SUL": "RS",
    "RONDONIA": "RO",
    "RORAIMA": "RR",
    "SANTA CATARINA": "SC",
    "SAO PAULO": "SP",
    "SERGIPE": "SE",
    "TOCANTINS": "TO",
}

PATIENT_COLUMNS = S.SILVER_COLUMNS[S.PATIENTS]
AGE_AS_OF = dt.date(2025, 1, 1)
PLACEHOLDER_BIRTH = dt.date(1900, 1, 1)


def patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, S.PATIENTS)


def current_patients(bronze: DataFrame, *columns: str) -> DataFrame:
    """Per id the row with the greatest _loaded_at, with ``columns`` or all."""
    return latest_per_key(bronze, ["id"], "_loaded_at", columns)


def cpf_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current patient's CPF as valid, invalid, malformed or missing."""
    cur = current_patients(patients(spark, data_dir), "cpf")
    return cur.select("id", cpf_digits(F.col("cpf")).alias("cpf_digits"), cpf_status(F.col("cpf")).alias("status"))


def patients_duplicate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid CPFs held by two or more distinct current patient ids."""
    cur = current_patients(patients(spark, data_dir), "cpf")
    return (
        cur.select("id", cpf_valid_digits(F.col("cpf")).alias("cpf_digits"))
        .where(F.col("cpf_digits").isNotNull())
        .groupBy("cpf_digits")
        .agg(F.count_distinct("id").alias("n_ids"), F.sort_array(F.collect_set("id")).alias("ids"))
        .where(F.col("n_ids") >= 2)
    )


def state_key(uf):
    """State code: trimmed, upper-cased, accents removed; full names mapped."""
    cleaned = F.upper(trim_ws(strip_accents(uf)))
    names = F.create_map(*[F.lit(x) for pair in STATE_CODES.items() for x in pair])
    mapped = F.try_element_at(names, collapse_spaces(cleaned))
    return F.when(cleaned.isNull() | (cleaned == ""), F.lit(None)).otherwise(F.coalesce(mapped, cleaned))


def patients_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current patients per cleaned state code."""
    cur = current_patients(patients(spark, data_dir), "uf")
    return cur.select(state_key(F.col("uf")).alias("uf")).groupBy("uf").agg(F.count(F.lit(1)).alias("n_patients"))


def age_band(birth, as_of: dt.date):
    as_of_c = F.lit(as_of)
    before_birthday = (F.month(as_of_c) < F.month(birth)) | (
        (F.month(as_of_c) == F.month(birth)) & (F.dayofmonth(as_of_c) < F.dayofmonth(birth))
    )
    age = F.year(as_of_c) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)
    return (
        F.when(birth.isNull() | (birth == F.lit(PLACEHOLDER_BIRTH)) | (birth > as_of_c), F.lit("unknown"))
        .when(age < 18, F.lit("0-17"))
        .when(age < 40, F.lit("18-39"))
        .when(age < 60, F.lit("40-59"))
        .otherwise(F.lit("60+"))
    )


def patients_age_bands(spark: SparkSession, data_dir: str, as_of: dt.date = AGE_AS_OF) -> DataFrame:
    """Current patients per age band at ``as_of``; unusable births apart."""
    cur = current_patients(patients(spark, data_dir), "data_nascimento")
    return (
        cur.select(age_band(F.col("data_nascimento"), as_of).alias("band"))
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("n_patients"))
    )


def patient_email_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail domains of current patients; malformed and missing apart."""
    cur = current_patients(patients(spark, data_dir), "email")
    return cur.select(email_domain(F.col("email")).alias("domain")).groupBy("domain").agg(
        F.count(F.lit(1)).alias("n_patients")
    )


def patients_pii_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shareable extract with CPF, e-mail and phone masked.

    An e-mail is masked when, trimmed and lower-cased, it holds one '@' with
    text on both sides; the domain is kept, the local part reduced to its
    first character.
    """
    cur = current_patients(patients(spark, data_dir), "cpf", "nome", "email", "telefone")
    d = cpf_digits(F.col("cpf"))
    e = email_clean(F.col("email"))
    p = phone_digits(F.col("telefone"))
    return cur.select(
        "id",
        "nome",
        F.when(d.isNotNull(), F.concat(F.lit("***."), F.substring(d, 4, 3), F.lit("."), F.substring(d, 7, 3), F.lit("-**"))).alias("cpf_masked"),
        F.when(email_has_one_at(F.col("email")), F.concat(F.substring(e, 1, 1), F.lit("***@"), F.substring_index(e, "@", -1))).alias("email_masked"),
        F.when(F.length(p) >= 8, F.concat(F.lit("***"), F.substring(p, -4, 4))).alias("telefone_masked"),
    )


def patients_new_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """New registrations per UTC month and the running total.

    The running total is a window over the per-month counts only (one row
    per calendar month), never over patient rows.
    """
    first = patients(spark, data_dir).groupBy("id").agg(F.min("created_at").alias("first_at"))
    monthly = first.select(utc_month(F.col("first_at")).alias("month")).groupBy("month").agg(
        F.count(F.lit(1)).alias("n_new")
    )
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("n_total", F.sum("n_new").over(w))


def patient_contact_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: current patients with a usable e-mail, phone and CPF."""
    cur = current_patients(patients(spark, data_dir), "cpf", "email", "cidade", "telefone")
    city = blank_to_null(name_key(F.col("cidade")))
    return (
        cur.select(
            city.alias("city"),
            email_is_valid(F.col("email")).alias("e"),
            F.coalesce(F.length(phone_digits(F.col("telefone"))) >= 10, F.lit(False)).alias("p"),
            cpf_valid_digits(F.col("cpf")).isNotNull().alias("c"),
        )
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("n_patients"),
            F.count_if("e").alias("n_email"),
            F.count_if("p").alias("n_phone"),
            F.count_if("c").alias("n_cpf"),
        )
    )


def patients_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ distinct counts of ids, CPFs and names (1% error)."""
    raw = patients(spark, data_dir)
    return raw.agg(
        F.approx_count_distinct("id", 0.01).alias("distinct_ids"),
        F.approx_count_distinct(cpf_stripped(F.col("cpf")), 0.01).alias("distinct_cpfs"),
        F.approx_count_distinct(name_key(F.col("nome")), 0.01).alias("distinct_names"),
    )


def patients_fuzzy_duplicates(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    """Pairs of current ids born the same day whose names are within two edits."""
    cur = current_patients(patients(spark, data_dir), "nome", "data_nascimento").where(
        F.col("data_nascimento").isNotNull() & (F.col("data_nascimento") != F.lit(PLACEHOLDER_BIRTH))
    )
    keyed = cur.select("id", plain_key(F.col("nome")).alias("name_key"), "data_nascimento")
    return similar_pairs(keyed, "id", "name_key", "data_nascimento", max_distance)


def patients_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current patient registry merged from bronze loads (latest wins)."""
    tag = state_suffix(data_dir)
    src = patients(spark, data_dir).select(*PATIENT_COLUMNS, "_loaded_at")
    return merge_latest(src, f"current.cadastro_cliente_{tag}", ["id"], "_loaded_at")


def patients_history_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of patient registrations, kept across runs."""
    tag = state_suffix(data_dir)
    rows = patients(spark, data_dir).select("id", "_loaded_at", *PATIENT_COLUMNS[1:])
    hist = scd2_merge(rows, f"history.cadastro_cliente_{tag}", "id", "_loaded_at", PATIENT_COLUMNS[1:])
    return hist.select("id", "valid_from", "valid_to", "is_current", "nome", "email", "telefone", "rua")


GOLD_CURRENT_TABLE = "gold.cadastro_cliente_atual"


def gold_patients_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract-checked gold patients, one row per id (newest registration)."""
    cur = current_patients(patients(spark, data_dir))
    df = check_contract(select_aliased(cur, S.GOLD_PATIENTS), S.PATIENTS_CONTRACT)
    return materialize_table(df, GOLD_CURRENT_TABLE)



def patients_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient id, the fields that changed between consecutive deliveries.

    Deliveries are ordered by ``_loaded_at`` (exact copies once); values
    compare exactly, NULL equal to NULL. One row per changed field, values
    as text (timestamps in ISO-8601 UTC).
    """
    fields = PATIENT_COLUMNS[1:]
    rows = patients(spark, data_dir).select("id", "_loaded_at", *fields).distinct()
    w = Window.partitionBy("id").orderBy("_loaded_at", *[F.col(c).asc_nulls_first() for c in fields])
    types = dict(rows.dtypes)
    state = F.struct(*[
        (utc_iso(F.col(c)) if types[c] == "timestamp" else F.col(c).cast("string")).alias(c) for c in fields
    ])
    paired = rows.select("id", "_loaded_at", state.alias("cur"), F.lag(state).over(w).alias("prev"))
    changes = F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(f"prev.{c}").alias("old_value"), F.col(f"cur.{c}").alias("new_value"))
        for c in fields
    ])
    return (
        paired.where(F.col("prev").isNotNull())
        .select("id", F.col("_loaded_at").alias("loaded_at"), F.explode(changes).alias("c"))
        .where(~F.col("c.old_value").eqNullSafe(F.col("c.new_value")))
        .select("id", "loaded_at", "c.field", "c.old_value", "c.new_value")
    )


# Reference SQL (DuckDB) for the jobs above, used by the test suite.
_STRIPPED = "regexp_replace(cpf, '[.\\- ]', '', 'g')"
_DIGITS = (
    f"CASE WHEN NOT (cpf IS NULL OR trim(cpf) = '') AND regexp_full_match({_STRIPPED}, '[0-9]{{9,11}}') "
    f"THEN lpad({_STRIPPED}, 11, '0') END"
)


def _check_sql(d: str, n: int) -> str:
    terms = " + ".join(f"CAST(substr({d}, {i}, 1) AS INTEGER) * {n + 2 - i}" for i in range(1, n + 1))
    return f"((({terms}) * 10) % 11) % 10"


_ALL_EQUAL = ", ".join(f"'{d * 11}'" for d in "0123456789")
_VALID = (
    f"({_check_sql('d', 9)} = CAST(substr(d, 10, 1) AS INTEGER) AND "
    f"{_check_sql('d', 10)} = CAST(substr(d, 11, 1) AS INTEGER) AND d NOT IN ({_ALL_EQUAL}))"
)

CPF_VALIDATION_SQL = f"""
SELECT id, CASE WHEN status IN ('valid', 'invalid') THEN d END AS cpf_digits, status FROM (
  SELECT id, d, CASE WHEN cpf IS NULL OR trim(cpf) = '' THEN 'missing'
                     WHEN d IS NULL THEN 'malformed'
                     WHEN {_VALID} THEN 'valid' ELSE 'invalid' END AS status
  FROM (SELECT id, cpf, {_DIGITS} AS d FROM ({_CUR}) c) x) y
"""

PATIENTS_DUPLICATE_PEOPLE_SQL = f"""
SELECT d AS cpf_digits, count(DISTINCT id) AS n_ids, list_sort(list(DISTINCT id)) AS ids
FROM (SELECT id, {_DIGITS} AS d FROM ({_CUR}) c) x
WHERE d IS NOT NULL AND {_VALID}
GROUP BY d HAVING count(DISTINCT id) >= 2
"""

_EMAIL = "lower(trim(email))"
_EMAIL_OK = f"coalesce(regexp_full_match({_EMAIL}, '[^@\\s]+@[^@\\s]+'), false)"

PATIENT_EMAIL_DOMAINS_SQL = f"""
SELECT CASE WHEN {_EMAIL} IS NULL OR {_EMAIL} = '' THEN '(missing)'
            WHEN {_EMAIL_OK} THEN split_part({_EMAIL}, '@', 2) ELSE '(invalid)' END AS domain,
       count(*) AS n_patients
FROM ({_CUR}) c GROUP BY 1
"""

_PHONE = "regexp_replace(telefone, '[^0-9]', '', 'g')"

PATIENTS_PII_MASKED_SQL = f"""
SELECT id, nome,
  CASE WHEN {_DIGITS} IS NOT NULL THEN '***.' || substr({_DIGITS}, 4, 3) || '.' || substr({_DIGITS}, 7, 3) || '-**' END AS cpf_masked,
  CASE WHEN coalesce(regexp_full_match({_EMAIL}, '[^@]+@[^@]+'), false)
       THEN substr({_EMAIL}, 1, 1) || '***@' || split_part({_EMAIL}, '@', 2) END AS email_masked,
  CASE WHEN length({_PHONE}) >= 8 THEN '***' || right({_PHONE}, 4) END AS telefone_masked
FROM ({_CUR}) c
"""

PATIENTS_NEW_PER_MONTH_SQL = """
WITH f AS (SELECT id, min(created_at) AS first_at FROM bronze_cadastro_cliente GROUP BY id),
m AS (SELECT CAST(date_trunc('month', first_at AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS n_new FROM f GROUP BY 1)
SELECT month, n_new, CAST(sum(n_new) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS n_total FROM m
"""

PATIENT_CONTACT_COMPLETENESS_SQL = f"""
SELECT CASE WHEN {_nk('cidade')} = '' THEN NULL ELSE {_nk('cidade')} END AS city,
       count(*) AS n_patients,
       count(*) FILTER (WHERE {_EMAIL_OK}) AS n_email,
       count(*) FILTER (WHERE length({_PHONE}) >= 10) AS n_phone,
       count(*) FILTER (WHERE d IS NOT NULL AND {_VALID}) AS n_cpf
FROM (SELECT *, {_DIGITS} AS d FROM ({_CUR}) c) x GROUP BY 1
"""

PATIENTS_AGE_BANDS_SQL = f"""
SELECT band, count(*) AS n_patients FROM (
  SELECT CASE WHEN data_nascimento IS NULL OR data_nascimento = DATE '1900-01-01' OR data_nascimento > DATE '2025-01-01' THEN 'unknown'
              WHEN date_sub('year', data_nascimento, DATE '2025-01-01') < 18 THEN '0-17'
              WHEN date_sub('year', data_nascimento, DATE '2025-01-01') < 40 THEN '18-39'
              WHEN date_sub('year', data_nascimento, DATE '2025-01-01') < 60 THEN '40-59'
              ELSE '60+' END AS band
  FROM ({_CUR}) c) b GROUP BY band
"""

PATIENTS_BY_STATE_SQL = f"""
WITH s AS (SELECT upper({_tw('strip_accents(uf)')}) AS cleaned FROM ({_CUR}) c),
names(name, code) AS (VALUES {", ".join(f"('{k}', '{v}')" for k, v in STATE_CODES.items())})
SELECT CASE WHEN cleaned IS NULL OR cleaned = '' THEN NULL ELSE coalesce(n.code, cleaned) END AS uf, count(*) AS n_patients
FROM s LEFT JOIN names n ON regexp_replace(trim(s.cleaned), '\\s+', ' ', 'g') = n.name GROUP BY 1
"""

PATIENTS_FUZZY_DUPLICATES_SQL = f"""
WITH k AS (SELECT id, lower(trim(regexp_replace(strip_accents(nome), '\\s+', ' ', 'g'))) AS name_key, data_nascimento
           FROM ({_CUR}) c WHERE data_nascimento IS NOT NULL AND data_nascimento <> DATE '1900-01-01')
SELECT a.id AS id_a, b.id AS id_b, CAST(levenshtein(a.name_key, b.name_key) AS INTEGER) AS distance
FROM k a JOIN k b ON a.data_nascimento = b.data_nascimento AND a.id < b.id
WHERE levenshtein(a.name_key, b.name_key) <= 2
"""

PATIENTS_UPSERT_MERGE_SQL = _CUR

GOLD_PATIENTS_CURRENT_SQL = f"""
SELECT id, nome, data_nascimento, cpf, telefone, email, rua, numero, bairro, cidade, uf, created_at AS criado_em
FROM ({_CUR}) c
"""

PATIENTS_HISTORY_SNAPSHOT_SQL = """
WITH r AS (SELECT DISTINCT id, _loaded_at, uf, cpf, rua, nome, email, bairro, cidade, numero, telefone, created_at, data_nascimento
           FROM bronze_cadastro_cliente),
o AS (SELECT *, lag(struct_pack(uf, cpf, rua, nome, email, bairro, cidade, numero, telefone, created_at, data_nascimento))
        OVER (PARTITION BY id ORDER BY _loaded_at, uf NULLS FIRST, cpf NULLS FIRST, rua NULLS FIRST, nome NULLS FIRST,
              email NULLS FIRST, bairro NULLS FIRST, cidade NULLS FIRST, numero NULLS FIRST, telefone NULLS FIRST,
              created_at NULLS FIRST, data_nascimento NULLS FIRST) AS prev
      FROM r),
v AS (SELECT * FROM o WHERE prev IS NULL OR prev IS DISTINCT FROM
        struct_pack(uf, cpf, rua, nome, email, bairro, cidade, numero, telefone, created_at, data_nascimento))
SELECT id, _loaded_at AS valid_from, lead(_loaded_at) OVER (PARTITION BY id ORDER BY _loaded_at) AS valid_to,
       lead(_loaded_at) OVER (PARTITION BY id ORDER BY _loaded_at) IS NULL AS is_current, nome, email, telefone, rua
FROM v
"""

def _txt(c: str) -> str:
    if c.endswith("created_at"):
        return f"strftime({c} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ')"
    return f"CAST({c} AS VARCHAR)"


_PATIENT_FIELDS = ["uf", "cpf", "rua", "nome", "email", "bairro", "cidade", "numero", "telefone", "created_at", "data_nascimento"]

PATIENTS_FIELD_CHANGES_SQL = (
    "WITH r AS (SELECT DISTINCT id, _loaded_at, " + ", ".join(_PATIENT_FIELDS) + " FROM bronze_cadastro_cliente), "
    "p AS (SELECT *, " + ", ".join(f"lag({c}) OVER w AS prev_{c}" for c in _PATIENT_FIELDS)
    + ", lag(_loaded_at) OVER w AS prev_at FROM r WINDOW w AS (PARTITION BY id ORDER BY _loaded_at, "
    + ", ".join(f"{c} NULLS FIRST" for c in _PATIENT_FIELDS) + ")) "
    + " UNION ALL ".join(
        f"SELECT id, _loaded_at AS loaded_at, '{c}' AS field, {_txt('prev_' + c)} AS old_value, "
        f"{_txt(c)} AS new_value FROM p WHERE prev_at IS NOT NULL AND prev_{c} IS DISTINCT FROM {c}"
        for c in _PATIENT_FIELDS
    )
)
