"""Personal data in texts: proposed generously, selected by boosted trees.

Patterns propose spans of several kinds, which may overlap. Spans with a
checkable format (e-mail and IP addresses, card numbers with their check digit,
international phone numbers) are certain and always reported. The same checks,
and tell-tale words before looser spans, label the proposals; boosted trees
learn from format and context what such spans look like and judge the rest: a
threshold, set on judgements of proposals not seen in training, decides which are added.

All of it is built-in Spark functions and Spark's own tree learner.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.operators.layout import checkpoint
from larkspur.session import work_dir
from larkspur.tables import read_table

# Kinds with a format that can be checked, in the order in which they are reported. Quantifiers
# give nothing back, and a look behind stops a run from being tried again at each character.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Kinds without one: numbers in groups, and long strings of letters and digits.
LOOSE_PATTERNS = {
    "number": r"(?<![0-9A-Za-z+.-])\(?[0-9]{2,5}\)?(?:[ ./-]\(?[0-9]{2,6}\)?){1,5}(?![0-9A-Za-z])",
    "secret": r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{20,}+",
}
PATTERNS = BASE_PATTERNS | LOOSE_PATTERNS
KINDS = list(PATTERNS)
# Words before a loose span that mark it as personal or secret.
TELLING = {"number": r"(?i)(tel|phone|fon|mobil|call|fax|ssn|passport|account)\W*$",
           "secret": r"(?i)(key|token|secret|passw\w*|pwd)\W*$"}
BYTE = "(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

FEATURES = ["kind_no", "length", "digits", "capitals", "signs", "groups", "hexadecimal", "after_letter",
            "after_sign", "before_letter", "telling", "near_digits"]
# How sure additions must be on proposals that the trees have not seen.
PRECISION = 0.95


def _count(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _valid(kind: str, found: Column, before: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return found.rlike(rf"^0*{BYTE}(?:\.0*{BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return before.rlike(TELLING[kind]) & found.rlike("[0-9]")


def proposals(rows: DataFrame) -> DataFrame:
    """All spans that the patterns find in ``rows`` (row, text), leftmost first and
    without overlap within a kind.

    Columns: row, kind, start and end (code points, end exclusive), valid, and
    the features of the trees.
    """
    found = None
    for number, (kind, pattern) in enumerate(PATTERNS.items()):
        # What lies between the matches tells where they are and what surrounds them.
        parts = F.arrays_zip(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("found"),
                             F.split("text", pattern, -1).alias("before"),
                             F.slice(F.split("text", pattern, -1), 2, 1 << 30).alias("after"))
        one = (rows.filter(F.col("text").rlike(pattern)).select("row", F.posexplode(parts).alias("at", "p"))
               .select("row", "at", "p.found", "p.before", "p.after")
               .withColumn("kind", F.lit(kind)).withColumn("kind_no", F.lit(number))
               .withColumn("valid", _valid(kind, F.col("found"), F.right("before", F.lit(24)))))
        found = one if found is None else found.unionByName(one)
    order = Window.partitionBy("row", "kind").orderBy("at")
    passed = F.sum(F.char_length("before") + F.coalesce(F.char_length("found"), F.lit(0))).over(order)
    near = F.concat_ws(" ", F.right("before", F.lit(12)), F.left("after", F.lit(12)))
    text = F.col("found")
    return (found.withColumn("end", passed).filter("found is not null")
            .withColumn("start", F.col("end") - F.char_length("found"))
            .select("row", "kind", "kind_no", "start", "end", F.coalesce("valid", F.lit(False)).alias("valid"),
                    F.least(F.length(text), F.lit(200)).alias("length"), _count(text, "[0-9]").alias("digits"),
                    _count(text, "[A-Z]").alias("capitals"), _count(text, "[^0-9A-Za-z]").alias("signs"),
                    F.size(F.split(text, "[^0-9A-Za-z]+")).alias("groups"),
                    text.rlike("^[0-9a-fA-F]+$").cast("int").alias("hexadecimal"),
                    F.col("before").rlike("[A-Za-z]$").cast("int").alias("after_letter"),
                    F.col("before").rlike("[=:\"'#] ?$").cast("int").alias("after_sign"),
                    F.coalesce(F.col("after").rlike("^[A-Za-z]").cast("int"), F.lit(0)).alias("before_letter"),
                    F.right("before", F.lit(24)).rlike("|".join(TELLING.values())).cast("int").alias("telling"),
                    _count(near, "[0-9]").alias("near_digits")))


def _with_features(found: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found)


def _chance(model: GBTClassificationModel, found: DataFrame) -> DataFrame:
    return model.transform(_with_features(found)).withColumn("chance", vector_to_array("probability")[1])


def train_selector(found: DataFrame, precision: float = PRECISION) -> tuple[GBTClassificationModel, float] | None:
    """Boosted trees fitted to all proposals, and the lowest threshold at which trees are right
    often enough on proposals they have not seen; none where there is no such threshold, or
    proposals are all valid or all not.

    For the threshold, each half of the proposals is judged by trees fitted to the other.
    Proposals with equal features are one row, weighted by their number, so that
    training costs what they differ in.
    """
    half = F.pmod(F.xxhash64("row", "kind", "start"), F.lit(2))
    alike = checkpoint(found.groupBy(half.alias("half"), F.col("valid").cast("double").alias("label"), *FEATURES)
                       .agg(F.count(F.lit(1)).cast("double").alias("n")).orderBy("label", *FEATURES))
    if alike.select("half", "label").distinct().count() < 4:
        return None
    trees = GBTClassifier(maxIter=10, maxDepth=4, maxBins=32, seed=1, weightCol="n")
    judged = [_chance(trees.fit(_with_features(alike.filter(F.col("half") != k))), alike.filter(F.col("half") == k))
              for k in range(2)]
    by_chance = (judged[0].unionByName(judged[1]).groupBy(F.floor(F.col("chance") * 100).alias("percent"))
                 .agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).collect())
    threshold, right, n = None, 0.0, 0
    for r in sorted(by_chance, key=lambda r: -r.percent):
        right, n = right + r.right, n + r.n
        if right >= precision * n and r.percent >= 50:
            threshold = r.percent / 100
    return None if threshold is None else (trees.fit(_with_features(alike)), threshold)


def select_spans(found: DataFrame, selector: tuple[GBTClassificationModel, float] | None) -> DataFrame:
    """The spans to report: row, kind, kind_no, start, end, base.

    Valid spans of the base kinds stay as they are, and invalid ones go: their
    check is the better judge. Looser spans are added where the trees are sure
    and no base span overlaps.
    """
    base = F.col("valid") & F.col("kind").isin(list(BASE_PATTERNS))
    if selector is None:
        return found.filter(base).select("row", "kind", "kind_no", "start", "end", F.lit(True).alias("base"))
    model, threshold = selector
    judged = _chance(model, found).select("row", "kind", "kind_no", "start", "end", base.alias("base"), "chance")
    order = Window.partitionBy("row").orderBy("start", "end")
    until = F.max(F.when(F.col("base"), F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    then = F.min(F.when(F.col("base"), F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(until, F.lit(0)) <= F.col("start")) & (F.coalesce(then, F.col("end")) >= F.col("end"))
    return (judged.withColumn("free", free)
            .filter(F.col("base") | (F.col("kind").isin(list(LOOSE_PATTERNS)) & F.col("free")
                                     & (F.col("chance") >= threshold))).drop("chance", "free"))


def _suspects(docs: DataFrame, text_col: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Rows that may hold personal data, written and numbered, and all others."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    suspect = text.rlike("[0-9@]|[A-Za-z0-9_/+-]{20}")
    docs.filter(suspect).withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder), docs.filter(~suspect)


def _selected(suspects: DataFrame, text_col: str) -> DataFrame:
    rows = suspects.select(F.col("_row").alias("row"), F.col(text_col).cast("string").alias("text"))
    found = checkpoint(proposals(rows))
    return select_spans(found, train_selector(found))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, the number of base spans of each kind, a SHA-256 of
    their list and the list of all spans, as ``kind:start:end`` by start.

    A null text counts as empty and has none. Null and repeated ids are kept.
    """
    folder = work_dir(docs.sparkSession, "personal-data")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    suspects, others = _suspects(docs, "text", folder)
    spans = F.sort_array(F.collect_list(F.struct("start", "kind_no", "end", "kind", "base")))
    per_row = _selected(suspects, "text").groupBy("row").agg(spans.alias("all"))
    listed = suspects.select("doc_id", "_row").join(per_row, F.col("_row") == F.col("row"), "left").select(
        "doc_id", F.coalesce("all", F.array().cast("array<struct<start:bigint,kind_no:int,end:bigint,"
                                                   "kind:string,base:boolean>>")).alias("all"))
    base = F.filter("all", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in BASE_PATTERNS]
    nothing = [F.lit(0).cast("long").alias(f"n_{kind}") for kind in BASE_PATTERNS]
    return listed.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"),
                         _joined(F.col("all")).alias("spans")).unionByName(
        others.select("doc_id", *nothing, F.sha2(F.lit(""), 256).alias("base_sha256"), F.lit("").alias("spans")))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each span replaced by its kind in brackets, such as ``[EMAIL]``;
    overlapping spans are replaced together. All columns and rows stay."""
    suspects, others = _suspects(docs, text_col, work_dir(docs.sparkSession, "redaction"))
    order = Window.partitionBy("row").orderBy("start", "end")
    before = F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cuts = (_selected(suspects, text_col).withColumn("from", before).filter("end > from").groupBy("row")
            .agg(F.sort_array(F.collect_list(F.struct("start", "end", "from", "kind"))).alias("cuts")))
    text = F.col(text_col)

    def part(cut: Column) -> Column:
        kept = F.substring(text, cut["from"].cast("int") + 1,
                           F.greatest(cut["start"] - cut["from"], F.lit(0)).cast("int"))
        return F.concat(kept, F.when(cut["start"] >= cut["from"], F.concat(F.lit("["), F.upper(cut["kind"]), F.lit("]")))
                        .otherwise(""))

    rest = F.substring(text, F.element_at("cuts", -1)["end"].cast("int") + 1, F.length(text))
    clean = F.when(F.col("cuts").isNull(), text).otherwise(
        F.concat(F.array_join(F.transform("cuts", part), ""), rest))
    done = suspects.join(cuts, F.col("_row") == F.col("row"), "left").withColumn(text_col, clean)
    return done.select(docs.columns).unionByName(others)


def document_personal_data(spark: SparkSession, data: str) -> DataFrame:
    """Personal data in every text of ``documents``."""
    return find_personal_data(read_table(spark, data, "documents"))
