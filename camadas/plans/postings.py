"""Scraped job-posting jobs.

A posting is scraped once per day while listed, so ``id`` repeats across
scrape days. The *latest* postings are, per id, the row with the greatest
``created_at`` (:func:`latest_postings`). One company holds about a tenth of
all postings; grouping by company uses partial aggregation, so that company
never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from camadas.functions.dates import parse_day_first, utc_date, utc_month
from camadas.functions.text import name_key, strip_accents, trim_ws
from camadas.operators.dedup import latest_per_key
from camadas.operators.quality import check_contract, column_dependencies
from camadas.operators.sinks import materialize_table
from camadas.plans import schemas as S
from camadas.plans.appointments import with_total
from camadas.plans.reference_sql import LATEST_POSTINGS_SQL as _LAT
from camadas.plans.reference_sql import day_first_sql as _d1
from camadas.plans.reference_sql import name_key_sql as _nk
from camadas.plans.reference_sql import trim_ws_sql as _tw
from camadas.sources.bronze import read_source

SILVER = S.SILVER_COLUMNS[S.POSTINGS]
LENIENT_TABLE = "gold.empregos_jaragua_do_sul_tolerante"
UNREADABLE_DATES_TABLE = "quarantine.empregos_data_ilegivel"
GOLD_CURRENT_TABLE = "gold.empregos_jaragua_do_sul_atual"


def postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, S.POSTINGS)


def latest_postings(bronze: DataFrame, *columns: str) -> DataFrame:
    """Per id the scraped row with the greatest created_at, with ``columns`` or all."""
    return latest_per_key(bronze, ["id"], "created_at", columns)


def job_postings_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest scraped state of every posting; the date stays text."""
    return latest_postings(postings(spark, data_dir)).select(*SILVER)


def job_postings_listing_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each posting stayed listed and the openings seen."""
    return postings(spark, data_dir).groupBy("id").agg(
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
        F.count_distinct("_scrape_run").alias("scrape_days"),
        F.min("quantidade_vagas").alias("min_openings"),
        F.max("quantidade_vagas").alias("max_openings"),
    )


def job_postings_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scrape day: postings listed, newly appeared and gone since the
    previous scrape day.

    Scrape days are numbered with a window over the distinct days only. One
    window per posting (its days in order) turns each (posting, day) into
    events: listed on the day, new on its first day, gone on the next day
    when it is not listed then; one aggregation by day counts them all.
    """
    seen = postings(spark, data_dir).select("id", F.col("_scrape_run").alias("scrape_run")).distinct()
    days = seen.select("scrape_run").distinct().withColumn(
        "day_no", F.row_number().over(Window.orderBy("scrape_run"))
    )
    per_id = Window.partitionBy("id").orderBy("day_no")
    marked = (
        seen.join(F.broadcast(days), "scrape_run")
        .withColumn("prev_no", F.lag("day_no").over(per_id))
        .withColumn("next_no", F.lead("day_no").over(per_id))
    )
    gone_next = F.col("next_no").isNull() | (F.col("next_no") != F.col("day_no") + 1)
    events = marked.select(F.explode(F.array(
        F.struct(
            F.col("day_no").alias("d"),
            F.lit(1).alias("listed"),
            F.col("prev_no").isNull().cast("int").alias("new"),
            F.lit(0).alias("gone"),
        ),
        F.struct(
            (F.col("day_no") + 1).alias("d"),
            F.lit(0).alias("listed"),
            F.lit(0).alias("new"),
            gone_next.cast("int").alias("gone"),
        ),
    )).alias("e")).select("e.*")
    counts = events.groupBy("d").agg(
        F.sum("listed").alias("n_listed"), F.sum("new").alias("n_new"), F.sum("gone").alias("n_gone")
    )
    return days.join(counts, days["day_no"] == counts["d"], "left").select(
        "scrape_run",
        F.coalesce("n_listed", F.lit(0)).cast("bigint").alias("n_listed"),
        F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new"),
        F.coalesce("n_gone", F.lit(0)).cast("bigint").alias("n_gone"),
    )


def _openings():
    return F.coalesce(F.sum("quantidade_vagas"), F.lit(0).cast("bigint")).alias("openings")


def job_postings_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vacancies advertised again under a new id after an earlier listing had ended.

    The starts and ends of all listings of a job are put in time order; the
    last end before a start is the listing that came before it. Listings are
    never paired, so a job advertised a thousand times costs a thousand rows.
    """
    seen = postings(spark, data_dir).where(F.col("id").isNotNull()).select("id", "created_at", "nome_da_vaga", "nome_da_empresa")
    whole = Window.partitionBy("id")
    spans = seen.distinct().withColumns({"first": F.min("created_at").over(whole), "last": F.max("created_at").over(whole)})
    listings = spans.where(F.col("created_at") == F.col("last")).groupBy("id", "first", "last").agg(
        F.max(name_key(F.col("nome_da_vaga"))).alias("title"), F.max(name_key(F.col("nome_da_empresa"))).alias("company")
    )
    # At one instant starts come first: a listing that ends then has not ended before.
    events = listings.dropna(subset=["title", "company"]).select("id", "title", "company", F.explode(F.array(
        F.struct(F.col("first").alias("at"), F.lit(0).alias("ends")), F.struct(F.col("last").alias("at"), F.lit(1).alias("ends"))
    )).alias("event")).select("id", "title", "company", "event.*")
    earlier = Window.partitionBy("title", "company").orderBy("at", "ends", F.desc("id")).rowsBetween(Window.unboundedPreceding, -1)
    ended = F.last(F.when(F.col("ends") == 1, F.struct("id", "at")), ignorenulls=True).over(earlier)
    return events.withColumn("previous", ended).where((F.col("ends") == 0) & F.col("previous").isNotNull()).select(
        "id", "title", "company", F.col("previous.id").alias("previous_id"),
        F.datediff(utc_date(F.col("at")), utc_date(F.col("previous.at"))).cast("bigint").alias("gap_days"),
    )


def job_postings_by_area_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest postings and openings per field of work and publication month."""
    lat = latest_postings(postings(spark, data_dir), "data_publicada", "quantidade_vagas", "area_de_atuacao")
    return (
        lat.select(
            name_key(F.col("area_de_atuacao")).alias("area"),
            F.trunc(parse_day_first(F.col("data_publicada")), "month").alias("month"),
            "quantidade_vagas",
        )
        .groupBy("area", "month")
        .agg(F.count(F.lit(1)).alias("n_postings"), _openings())
    )


def top_hiring_companies(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` companies offering the most openings in their latest postings.

    Openings sum the non-NULL counts (NULL when a company states none, which
    ranks last); ties go to the smaller company key. A top-k sort keeps ``n``
    rows per task before the final merge.
    """
    lat = latest_postings(postings(spark, data_dir), "nome_da_empresa", "quantidade_vagas")
    per_company = (
        lat.select(name_key(F.col("nome_da_empresa")).alias("company"), "quantidade_vagas")
        .groupBy("company")
        .agg(F.sum("quantidade_vagas").alias("openings"), F.count(F.lit(1)).alias("n_postings"))
    )
    order = [F.col("openings").desc_nulls_last(), F.col("company").asc_nulls_last()]
    top = per_company.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "company", "openings", "n_postings")


def vacancy_text_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest postings whose openings text disagrees with the number."""
    lat = latest_postings(postings(spark, data_dir), "numero_de_vagas", "quantidade_vagas")
    digits = F.regexp_extract(trim_ws(F.col("numero_de_vagas")), r"^([0-9]+)", 1)
    parsed = F.when(digits != "", digits.try_cast("bigint"))
    q = F.col("quantidade_vagas")
    reason = (
        F.when(F.col("parsed").isNull() & q.isNull(), F.lit("both_missing"))
        .when(F.col("parsed").isNull(), F.lit("text_not_numeric"))
        .when(q.isNull(), F.lit("number_missing"))
        .when(F.col("parsed") != q, F.lit("mismatch"))
    )
    return (
        lat.select("id", "numero_de_vagas", parsed.alias("parsed"), "quantidade_vagas")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
    )


def companies_per_month_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ count of distinct companies per scrape month (1% error)."""
    return (
        postings(spark, data_dir)
        .select(utc_month(F.col("created_at")).alias("month"), name_key(F.col("nome_da_empresa")).alias("company"))
        .groupBy("month")
        .agg(F.approx_count_distinct("company", 0.01).alias("companies"))
    )


def job_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings and distinct companies per title key (whole titles)."""
    lat = latest_postings(postings(spark, data_dir), "nome_da_vaga", "nome_da_empresa")
    return (
        lat.select(name_key(F.col("nome_da_vaga")).alias("title"), name_key(F.col("nome_da_empresa")).alias("company"))
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("n_postings"), F.count_distinct("company").alias("n_companies"))
    )


def mode_key(c):
    return F.lower(trim_ws(strip_accents(c)))


def work_mode_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of latest postings per work mode, spelling variants merged."""
    lat = latest_postings(postings(spark, data_dir), "formato_disponibilidade")
    counts = lat.select(mode_key(F.col("formato_disponibilidade")).alias("mode")).groupBy("mode").agg(
        F.count(F.lit(1)).alias("n_postings")
    )
    return with_total(counts, "n_postings", "_total").select(
        "mode", "n_postings", (F.col("n_postings") / F.col("_total")).alias("share")
    )


def gold_job_postings_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold postings with unreadable publication dates set to NULL.

    The rows whose non-NULL date could not be read go to a side table with
    their original text; the gold table is replaced atomically.
    """
    silver = postings(spark, data_dir).select(*SILVER)
    parsed = silver.withColumn("_parsed", parse_day_first(F.col("data_publicada")))
    bad = parsed.where(F.col("data_publicada").isNotNull() & F.col("_parsed").isNull()).select(
        "id", "created_at", F.col("data_publicada").alias("original_text")
    )
    materialize_table(bad, UNREADABLE_DATES_TABLE)
    gold = check_contract(
        parsed.withColumn("data_publicada", F.col("_parsed")).drop("_parsed"), S.POSTINGS_CONTRACT
    )
    return materialize_table(gold, LENIENT_TABLE)


def gold_job_postings_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract-checked gold postings holding each posting's latest state."""
    lat = latest_postings(postings(spark, data_dir)).select(*SILVER)
    gold = check_contract(lat.withColumn("data_publicada", parse_day_first(F.col("data_publicada"))), S.POSTINGS_CONTRACT)
    return materialize_table(gold, GOLD_CURRENT_TABLE)


# Reference SQL (DuckDB) for the jobs above, used by the test suite.
_SILVER_LIST = ", ".join(SILVER)

JOB_POSTINGS_LATEST_SQL = f"SELECT {_SILVER_LIST} FROM ({_LAT}) l"

JOB_POSTINGS_LISTING_SPANS_SQL = """
SELECT id, min(created_at) AS first_seen, max(created_at) AS last_seen, count(DISTINCT _scrape_run) AS scrape_days,
       min(quantidade_vagas) AS min_openings, max(quantidade_vagas) AS max_openings
FROM bronze_scraping_empregos_jgua GROUP BY id
"""

JOB_POSTINGS_DAILY_CHANGES_SQL = """
WITH s AS (SELECT DISTINCT id, _scrape_run AS scrape_run FROM bronze_scraping_empregos_jgua),
d AS (SELECT scrape_run, lag(scrape_run) OVER (ORDER BY scrape_run) AS prev_run FROM (SELECT DISTINCT scrape_run FROM s) x),
f AS (SELECT id, min(scrape_run) AS first_run FROM s GROUP BY id)
SELECT d.scrape_run,
       (SELECT count(*) FROM s WHERE s.scrape_run = d.scrape_run) AS n_listed,
       (SELECT count(*) FROM f WHERE f.first_run = d.scrape_run) AS n_new,
       (SELECT count(*) FROM s p WHERE p.scrape_run = d.prev_run
          AND NOT EXISTS (SELECT 1 FROM s c WHERE c.scrape_run = d.scrape_run AND c.id = p.id)) AS n_gone
FROM d
"""

JOB_POSTINGS_BY_AREA_MONTH_SQL = f"""
SELECT {_nk('area_de_atuacao')} AS area, CAST(date_trunc('month', {_d1('data_publicada')}) AS DATE) AS month,
       count(*) AS n_postings, CAST(coalesce(sum(quantidade_vagas), 0) AS BIGINT) AS openings
FROM ({_LAT}) l GROUP BY 1, 2
"""

TOP_HIRING_COMPANIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY openings DESC NULLS LAST, company NULLS LAST) AS INTEGER) AS rank,
       company, openings, n_postings
FROM (SELECT {_nk('nome_da_empresa')} AS company, CAST(sum(quantidade_vagas) AS BIGINT) AS openings, count(*) AS n_postings
      FROM ({_LAT}) l GROUP BY 1) c
ORDER BY openings DESC NULLS LAST, company NULLS LAST LIMIT 20
"""

VACANCY_TEXT_MISMATCH_SQL = f"""
SELECT id, numero_de_vagas, parsed, quantidade_vagas,
       CASE WHEN parsed IS NULL AND quantidade_vagas IS NULL THEN 'both_missing'
            WHEN parsed IS NULL THEN 'text_not_numeric'
            WHEN quantidade_vagas IS NULL THEN 'number_missing' ELSE 'mismatch' END AS reason
FROM (SELECT id, numero_de_vagas, quantidade_vagas,
             TRY_CAST(NULLIF(regexp_extract({_tw('numero_de_vagas')}, '^([0-9]+)', 1), '') AS BIGINT) AS parsed
      FROM ({_LAT}) l) x
WHERE parsed IS NULL OR quantidade_vagas IS NULL OR parsed <> quantidade_vagas
"""

JOB_TITLE_COUNTS_SQL = f"""
SELECT {_nk('nome_da_vaga')} AS title, count(*) AS n_postings, count(DISTINCT {_nk('nome_da_empresa')}) AS n_companies
FROM ({_LAT}) l GROUP BY 1
"""

WORK_MODE_SHARE_SQL = f"""
SELECT mode, count(*) AS n_postings, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT lower({_tw('strip_accents(formato_disponibilidade)')}) AS mode FROM ({_LAT}) l) x GROUP BY 1
"""

GOLD_JOB_POSTINGS_LENIENT_SQL = f"""
SELECT {', '.join(f"{_d1(c)} AS {c}" if c == 'data_publicada' else c for c in SILVER)}
FROM bronze_scraping_empregos_jgua
"""

GOLD_JOB_POSTINGS_CURRENT_SQL = f"""
SELECT id, nome_da_vaga, nome_da_empresa, {_d1('data_publicada')} AS data_publicada, numero_de_vagas, quantidade_vagas,
       senioridade, formato_disponibilidade, area_de_atuacao, cidade, regiao, logo_da_empresa, saber_mais, created_at
FROM ({_LAT}) l
"""


def role_key(title):
    """Title without accents, case and spacing, and without a trailing
    ' - note' appended to the role."""
    from camadas.functions.text import plain_key

    return plain_key(F.regexp_replace(title, r"\s+-\s+.*$", ""))


def job_title_clusters(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    """Clusters of near-identical job titles.

    Titles reduce to a role key (accents, case, spacing and appended notes
    removed); role keys within ``max_distance`` edits are linked by the
    pigeonhole pairing and joined into connected components. Output: each
    title key, its cluster (the smallest role key of the component) and its
    number of scraped rows.
    """
    from camadas.functions.text import plain_key
    from camadas.operators.graph import connected_components
    from camadas.operators.similarity import similar_pairs

    titles = (
        postings(spark, data_dir)
        .select(plain_key(F.col("nome_da_vaga")).alias("title"), role_key(F.col("nome_da_vaga")).alias("role"))
        .groupBy("title", "role")
        .agg(F.count(F.lit(1)).alias("n_postings"))
    )
    roles = titles.select(F.col("role").alias("node")).distinct()
    pairs = similar_pairs(
        roles.select(F.col("node").alias("role"), F.lit(1).alias("block")).withColumn("rid", F.col("role")),
        "rid", "role", "block", max_distance,
    ).select(F.col("id_a").alias("src"), F.col("id_b").alias("dst"))
    comps = connected_components(roles, pairs)
    return titles.join(comps, titles["role"] == comps["node"]).select(
        "title", F.col("component").alias("cluster"), "n_postings"
    )


def job_postings_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each column of the scraped postings determines each other one.

    ``n_exceptions`` is the fewest rows to remove so that equal values of the
    determinant always meet equal values of the dependent; 0 means it fixes it.
    Columns fixed by the same determinant belong in one dimension.
    """
    return column_dependencies(postings(spark, data_dir))


JOB_POSTINGS_REPOSTS_SQL = f"""
WITH spans AS (SELECT id, min(created_at) AS first, max(created_at) AS last FROM bronze_scraping_empregos_jgua GROUP BY 1),
l AS (SELECT s.id, s.first, s.last, max({_nk('nome_da_vaga')}) AS title, max({_nk('nome_da_empresa')}) AS company
      FROM spans s JOIN bronze_scraping_empregos_jgua b ON b.id = s.id AND b.created_at = s.last GROUP BY 1, 2, 3)
SELECT id, title, company, previous_id, gap_days FROM (
  SELECT a.id, a.title, a.company, b.id AS previous_id,
    CAST(CAST(a.first AT TIME ZONE 'UTC' AS DATE) - CAST(b.last AT TIME ZONE 'UTC' AS DATE) AS BIGINT) AS gap_days,
    row_number() OVER (PARTITION BY a.id ORDER BY b.last DESC, b.id) AS rn
  FROM l a JOIN l b ON a.title = b.title AND a.company = b.company AND a.id <> b.id AND b.last < a.first) WHERE rn = 1
"""

_COLUMNS = [*SILVER, "_scrape_run"]
JOB_POSTINGS_DEPENDENCIES_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS determinant, '{b}' AS dependent, CAST(coalesce(sum(n - most), 0) AS BIGINT) AS n_exceptions FROM ("
    f"SELECT sum(n) AS n, max(n) AS most FROM (SELECT {a} AS a, {b} AS b, count(*) AS n FROM bronze_scraping_empregos_jgua GROUP BY 1, 2) GROUP BY a)"
    for a in _COLUMNS for b in _COLUMNS if a != b
)
