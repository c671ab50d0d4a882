"""Landed responses of the employee registry API.

Each landed response is one row: ``response_id``, the fetch ``run_id``,
``requested_at``, ``status_code`` and the raw ``body`` text. A usable
response has status 200 and a body that is a JSON array of flat objects.
Decoding happens inside the JVM with ``from_json``; one body is one row, so
parallelism comes from the number of responses, and no record ever passes
through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from camadas.plans.schemas import EMPLOYEE_COLUMNS, EMPLOYEE_LABELS

RECORD_TYPE = "map<string,string>"


def _is_json_array(body: Column) -> Column:
    """True when ``body`` is one complete JSON array and nothing else (NULL-safe).

    JSON functions stop reading where their value ends. Set inside an array and
    inside an object, the text parses as one element of both only when nothing
    but white space surrounds it.
    """
    element = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    value = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), body, F.lit("}")))) == 1
    return F.coalesce(F.json_array_length(body).isNotNull() & element & value, F.lit(False))


def outcome(status_code: Column, body: Column) -> Column:
    """'ok', 'http_error', 'json_error' or 'request_error' for one response."""
    return (
        F.when(status_code.isNull(), F.lit("request_error"))
        .when(status_code != 200, F.lit("http_error"))
        .when(_is_json_array(body), F.lit("ok"))
        .otherwise(F.lit("json_error"))
    )


def triage(responses: DataFrame) -> DataFrame:
    """Label each response and count its records when usable.

    Columns: response_id, run_id, status_code, outcome, n_records.
    """
    o = outcome(F.col("status_code"), F.col("body"))
    return responses.select(
        "response_id",
        "run_id",
        "status_code",
        o.alias("outcome"),
        F.when(o == "ok", F.json_array_length("body").cast("bigint")).alias("n_records"),
    )


def ok_responses(responses: DataFrame) -> DataFrame:
    return responses.where(outcome(F.col("status_code"), F.col("body")) == "ok")


def records(responses: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per record of every ok response, with the response's ``keep`` columns in front.

    Columns: response_id, run_id, requested_at, record_no (1-based), rec
    (map of label -> value text; JSON null gives a NULL value). An element
    that is no object is left out; the page's other records keep their numbers.
    """
    carried = [*keep, "response_id", "run_id", "requested_at"]
    ok = ok_responses(responses).select(
        *carried,
        F.from_json("body", "array<string>").alias("recs"),
    )
    return ok.select(
        *carried,
        F.posexplode("recs").alias("pos", "rec"),
    ).select(
        *carried,
        (F.col("pos") + 1).cast("bigint").alias("record_no"),
        F.from_json("rec", RECORD_TYPE).alias("rec"),
    ).where(F.col("rec").isNotNull())


def fields(recs: DataFrame) -> DataFrame:
    """One row per (record, key present): adds label and value columns."""
    return recs.select(
        "response_id", "run_id", "requested_at", "record_no",
        F.explode("rec").alias("label", "value"),
    )


def label_value(label: str, rec: Column | None = None) -> Column:
    """The record's value under ``label``, with blank '' and absent as NULL."""
    rec = F.col("rec") if rec is None else rec
    v = F.try_element_at(rec, F.lit(label))
    return F.when(v != "", v)


def whole_number(text: Column) -> Column:
    """Text as a whole number: '35' -> 35, '2.0' -> 2, 2.7 -> 2; NULL if not numeric."""
    return F.trim(text).try_cast("decimal(38,9)").cast("bigint")


def employee_columns(recs: DataFrame, keep: list[str] | None = None, as_text: bool = False) -> DataFrame:
    """Map records to the 44 bronze employee columns by the label map.

    Absent labels and blank values are NULL; ``cat_pag`` has no label and is
    NULL; integer columns parse whole numbers and a NULL ``quantos`` becomes 0.
    Other values stay exactly as sent. ``keep`` lists record-level columns to
    carry in front (such as ``response_id``). ``as_text`` leaves every column
    as the text that was sent.
    """
    by_column = {col: label for label, col in EMPLOYEE_LABELS.items()}
    out = [F.col(c) for c in (keep or [])]
    for name, dtype in EMPLOYEE_COLUMNS:
        label = by_column.get(name)
        v = label_value(label) if label else F.lit(None).cast("string")
        if dtype == "bigint" and not as_text:
            v = whole_number(v)
            if name == "quantos":
                v = F.coalesce(v, F.lit(0).cast("bigint"))
        out.append(v.cast("string" if as_text else dtype).alias(name))
    return recs.select(*out)
