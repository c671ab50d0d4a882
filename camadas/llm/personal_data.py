"""Find and redact personal data in text.

Exact patterns with their validity rules (Luhn sum, octet range, digit count)
give base spans that are always kept. Broad generators propose further,
overlapping spans: loosely written numbers and disguised addresses. Boosted
trees score these by format and context. What to accept they learn from exact
matches rewritten without their mark ('@' as '(at)', no '+'), what to reject
from proposals that a rule refutes; a proposal that no rule decides is no
example. The score they must reach is calibrated for precision on examples
held out of training.

Everything is column expressions and Spark's own tree learner.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from camadas.llm.shared import materialized, order_hash

#: Kind, pattern, and what a text must contain for the pattern to be tried.
#: Runs are possessive and start at their first character, or where the last
#: match ended, so that long runs cost no more than their length.
PATTERNS = (
    ("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    ("ip", r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]"),
    ("card", r"[0-9](?:[ -]?[0-9])++", r"[0-9][ -]?[0-9]"),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]"),
)
KINDS = tuple(kind for kind, _, _ in PATTERNS)
NUMBER = r"\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}+"
DISGUISED = r"(?i)\b[a-z0-9._%+-]{1,64} ?[(\[{] ?at ?[)\]}] ?[a-z0-9-]{1,63}(?: ?(?:\.|[(\[{] ?dot ?[)\]}]) ?[a-z0-9-]{1,63}){1,8}"
FEATURES = ("letters", "digits", "groups", "longest", "length", "parens", "dots", "dashes", "spaces", "glued", "assigned")


def spans(text: Column, pattern: str, needs: str) -> Column:
    """array<struct<start, end, found>> of the leftmost non-overlapping matches,
    counted in code points, end exclusive."""
    parts = F.struct(
        F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")
    )
    nothing = F.array().cast("array<struct<start:int,end:int,found:string>>")

    def located(m: Column) -> Column:
        def step(done: Column, i: Column) -> Column:
            start = done["at"] + F.length(F.get(m["between"], i))
            found = F.get(m["found"], i)
            end = start + F.length(found)
            return F.struct(end.alias("at"), F.concat(done["all"], F.array(F.struct(
                start.alias("start"), end.alias("end"), found.alias("found")))).alias("all"))

        places = F.filter(F.sequence(F.lit(0), F.size(m["found"])), lambda i: i < F.size(m["found"]))
        return F.aggregate(places, F.struct(F.lit(0).alias("at"), nothing.alias("all")), step, lambda done: done["all"])

    # Inside a one-element array the text is matched once, not once per match.
    return F.when(text.rlike(needs), F.transform(F.array(parts), located)[0]).otherwise(nothing)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def value(i: Column) -> Column:
        d = F.substr(F.reverse(digits), i + 1, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = _digits(found)
    if kind == "ip":
        small = lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3) & (F.right(F.concat(F.lit("000"), part), F.lit(3)).cast("int") <= 255)
        return F.forall(F.split(found, r"\."), small)
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """array<struct<start, rank, end>> of the exact patterns, in order; rank is the place in KINDS."""
    def of_kind(rank: int) -> Column:
        kind, pattern, needs = PATTERNS[rank]
        return F.transform(
            F.filter(spans(text, pattern, needs), lambda s: _valid(kind, s["found"])),
            lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end")),
        )

    return F.array_sort(F.concat(*[of_kind(rank) for rank in range(len(KINDS))]))


def proposals(text: Column) -> Column:
    """Loosely written numbers and disguised addresses with the characters around them."""
    loose = F.concat(spans(text, NUMBER, r"[0-9][ ().-]{0,2}[0-9]"), spans(text, DISGUISED, r"(?i)[(\[{] ?at ?[)\]}]"))
    return F.transform(loose, lambda s: _in_context(text, s["start"], s["end"], s["found"]))


def _in_context(text: Column, start: Column, end: Column, found: Column) -> Column:
    return F.struct(
        start.alias("start"), end.alias("end"), found.alias("found"),
        F.substr(text, F.greatest(start - 1, F.lit(1)), F.least(start, F.lit(2))).alias("before"),
        F.substr(text, end + 1, F.lit(1)).alias("after"),
    )


def unmarked(text: Column, base: Column) -> Column:
    """The addresses, cards and phone numbers of ``base`` as they look when
    written without '@', with dots between the digits, and without '+'."""
    def rewritten(s: Column) -> Column:
        found = F.substr(text, s["start"] + 1, s["end"] - s["start"])
        gap = F.when(F.xxhash64(found) % 2 == 0, " ").otherwise("")
        host = F.substring_index(found, "@", -1)
        spelled = F.when(F.xxhash64(found, F.lit(1)) % 2 == 0, host).otherwise(F.replace(host, F.lit("."), F.concat(gap, F.lit("(dot)"), gap)))
        mail = F.concat(F.substring_index(found, "@", 1), gap, F.lit("(at)"), gap, spelled)
        card = F.regexp_replace(_digits(found), "([0-9]{4})(?=[0-9])", "$1.")
        other = F.when(s["rank"] == 0, mail).when(s["rank"] == 2, card).otherwise(F.ltrim(found, F.lit("+")))
        return _in_context(text, s["start"], s["end"], other)

    return F.transform(F.filter(base, lambda s: s["rank"] != KINDS.index("ip")), rewritten)


def _refuted() -> Column:
    """Whether a rule tells that the proposal ``c`` is no personal data: a host
    that ends in no name; a number inside a word, four dotted numbers that are
    no address, a date, or digits that fit neither a phone nor a card."""
    found, digits = F.col("c.found"), _digits(F.col("c.found"))
    fits = F.length(digits).between(9, 15) | F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(False)
    other = F.col("glued") == 1
    other |= found.rlike(r"^[0-9]+(\.[0-9]+){3}$") | found.rlike(r"^(19|20)[0-9]{2}([.-])[01][0-9]\2[0-3][0-9](?![0-9])")
    return F.when(F.col("letters") > 0, ~found.rlike("[A-Za-z]{2}$")).otherwise(other | ~fits)


def _with_features(candidates: DataFrame) -> DataFrame:
    found = F.col("c.found")
    groups = F.regexp_extract_all(found, F.lit("[0-9]+"), F.lit(0))
    count = lambda chars: F.length(found) - F.length(F.regexp_replace(found, chars, ""))
    digits = _digits(found)
    card = F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(False)
    rank = F.when(found.rlike("[A-Za-z]"), 0).when(card, 2).otherwise(3)
    return candidates.withColumns({
        "rank": rank, "letters": found.rlike("[A-Za-z]").cast("int"), "digits": F.length(digits), "groups": F.size(groups),
        "longest": F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)), "length": F.length(found),
        "parens": count("[()]"), "dots": count(r"\."), "dashes": count("-"), "spaces": count(" "),
        "glued": (F.col("c.before").rlike(r"[\p{L}0-9]$") | F.col("c.after").rlike(r"^[\p{L}0-9]")).cast("int"),
        "assigned": F.col("c.before").rlike("[=:\"'#/_]").cast("int"),
    })


def fit(examples: DataFrame, precision: float = 0.98) -> tuple[PipelineModel, float] | None:
    """Learn from all ``examples`` which ones are ``confirmed``; return the
    model and the score that keeps ``precision`` on a held-out third. None when
    there is nothing to learn.

    Examples that look alike to the trees are counted and learned as one row of
    that weight, so the rows grow with the kinds of examples, not their number.
    """
    rows = materialized(
        examples.select(*FEATURES, F.col("confirmed").cast("double").alias("label"), F.pmod(F.xxhash64("c.found"), F.lit(3)).alias("fold"))
        .groupBy(*FEATURES, "label", "fold").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    if rows.where("fold > 0").select("label").distinct().count() < 2:
        return None
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(maxIter=8, maxDepth=3, maxBins=16, seed=7, cacheNodeIds=False, weightCol="weight")
    model = PipelineModel([vector, trees.fit(vector.transform(rows.where("fold > 0")))])
    held = model.transform(rows.where("fold = 0")).select("label", "weight", vector_to_array("probability")[1].alias("p"))
    steps = [i / 20 for i in range(10, 20)]
    kept = held.selectExpr(*[f"try_divide(sum(if(p >= {t}, label * weight, 0)), sum(if(p >= {t}, weight, 0))) as a{i}" for i, t in enumerate(steps)]).first()
    return model, next((t for t, a in zip(steps, kept, strict=True) if a is not None and a >= precision), 1.1)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """documents(doc_id, text) -> doc_id, base, added, row_key.

    base and added: array<struct<start, rank, end>> in order of start; rank is
    the place of the kind in KINDS. Added spans never overlap base ones. A null
    or empty text has no spans; rows that repeat a document keep their own
    result. Other columns are ignored.
    """
    text = F.col("text")
    contexts = F.array().cast("array<struct<start:int,end:int,found:string,before:string,after:string>>")
    found = materialized(documents.select(
        "doc_id", "text", order_hash("doc_id", "text").alias("row_key"),
        F.coalesce(base_spans(text), F.array().cast("array<struct<start:int,rank:int,end:int>>")).alias("base"),
        F.coalesce(proposals(text), contexts).alias("proposed"),
    ).select("doc_id", "row_key", "base", "proposed", F.coalesce(unmarked(text, F.col("base")), contexts).alias("unmarked")))
    touches = F.exists("base", lambda b: (b["start"] < F.col("c.end")) & (b["end"] > F.col("c.start")))
    proposed = found.where(F.size("proposed") > 0).select("row_key", "base", F.explode("proposed").alias("c")).where(~touches)
    candidates = _with_features(proposed.select("row_key", "c")).withColumn("refuted", _refuted())
    known = _with_features(found.where(F.size("unmarked") > 0).select("row_key", F.explode("unmarked").alias("c")))
    examples = known.withColumn("confirmed", F.lit(True)).unionByName(
        candidates.where("refuted").drop("refuted").withColumn("confirmed", F.lit(False))
    )
    learned = fit(examples)
    nothing = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    if learned is None:
        return found.select("doc_id", "base", nothing.alias("added"), "row_key")
    model, least = learned
    accepted = (
        model.transform(candidates.where("not refuted")).where(vector_to_array("probability")[1] >= least)
        .groupBy(F.col("row_key").alias("_key"))
        .agg(F.array_sort(F.collect_set(F.struct(F.col("c.start").alias("start"), "rank", F.col("c.end").alias("end")))).alias("added"))
    )
    return found.join(accepted, F.col("row_key") == F.col("_key"), "left").select(
        "doc_id", "base", F.coalesce("added", nothing).alias("added"), "row_key"
    )


def redacted(text: Column, found: Column) -> Column:
    """``text`` with each span of ``found`` replaced by its kind in brackets."""
    kinds = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    done = F.aggregate(
        F.array_sort(found), F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda a, s: F.when(s["start"] < a["at"], F.struct(F.greatest(a["at"], s["end"]).alias("at"), a["out"].alias("out"))).otherwise(
            F.struct(s["end"].alias("at"), F.concat(a["out"], F.substr(text, a["at"] + 1, s["start"] - a["at"]), F.get(kinds, s["rank"])).alias("out"))),
    )
    return F.transform(F.array(done), lambda a: F.concat(a["out"], F.substr(text, a["at"] + 1, F.length(text))))[0]


def number_of(kind: str, found: str) -> Column:
    """How many spans of one kind the column ``found`` holds."""
    return F.size(F.filter(found, lambda s: s["rank"] == KINDS.index(kind))).cast("bigint")


def listed(found: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined in order."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")
