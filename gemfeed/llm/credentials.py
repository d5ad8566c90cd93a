"""Secret scan: keys, tokens and passwords in documents, with weak candidates linked to their other parts.

Three kinds of secret are certain enough to report on their own:

* ``assign``: a word like "password" or "api_key" with a value of 12
  characters or more assigned to it,
* ``access``: an access key id that starts with AKIA,
* ``hex``: 16 hexadecimal digits or more.

Other parts of a credential look like ordinary text when they stand alone: a
short password, a random-looking token, a user name, an address.  They are
reported only where complementary parts meet, which is decided by an interval
join.  Its scopes are paragraphs; inside one, a part's interval is its place
widened by ``REACH`` characters.

* ``short`` (an assigned value under 12 characters) and ``random`` (a
  token with digits, small and capital letters) need an identifier or an
  endpoint that meets their interval.
* ``identifier`` (an assigned user name or client id) and ``endpoint`` (an
  address) need a secret that does: ``assign``, ``short`` or ``random``.

The join is a sweep over the parts in the order of their places: running
maxima from both sides give each part its nearest complement, so no pairs are
formed, however many parts a document has.  Texts don't leave their task; only
the lengths of matches are shuffled, by document.

Everything is built from Spark's own column functions.  Null and empty texts
have no spans.  Repeated rows are scanned on their own, whatever their ids;
other columns are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

REACH = 300
LEAST_VALUE = 12
ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
TOKEN = "A-Za-z0-9+/_=-"

# In the order in which spans that start at the same place are listed.
BASE_KINDS = ["assign", "access", "hex"]
PATTERNS = {
    "assign": rf"(?i)(?:password|passwd|secret|token|api_?key){ASSIGNED}([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "random": (rf"(?<![{TOKEN}])(?=[{TOKEN}]{{20}})(?=[A-Za-z+/_=-]*[0-9])(?=[A-Z0-9+/_=-]*[a-z])(?=[a-z0-9+/_=-]*[A-Z])"
               rf"[{TOKEN}]+"),
    "identifier": (rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|account|client_?id|access_?key_?id){ASSIGNED}"
                   r"[A-Za-z0-9@_.+-]*[A-Za-z0-9]"),
    "endpoint": (r"(?i)(?:https?|s?ftps?|ssh|wss?|s3|redis|amqps?|mysql|mongodb(?:\+srv)?|postgres(?:ql)?|jdbc:[a-z0-9]+)://"
                 r"""[^\x00-\x20"'<>]+|"""
                 rf"(?<![a-z])(?:host(?:_?name)?|endpoint|server){ASSIGNED}[A-Za-z0-9_-]+(?:\.[A-Za-z0-9_-]+)+(?::[0-9]+)?"),
}
PARAGRAPH_END = r"\n[\x20\t\r]*\n"
KINDS = [*BASE_KINDS, "short", "random", "identifier", "endpoint"]
SECRETS, PARTNERS = ["assign", "short", "random"], ["identifier", "endpoint"]


def _lengths(text: Column, kind: str, pattern: str) -> Column:
    """For every match its number, the length of the text since the match before, its own and its value's."""
    found = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1)) if kind != "assign" else \
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = (lambda match: F.length(F.regexp_extract(match, pattern, 1))) if kind == "assign" else F.length
    pairs = F.zip_with(found, F.split(text, pattern, -1), lambda match, gap: F.struct(
        F.lit(kind).alias("kind"), F.length(gap).alias("gap"), F.length(match).alias("size"), value(match).alias("value")))
    # The text after the last match has no match to go with it.
    numbered = F.transform(F.filter(pairs, lambda x: x["size"].isNotNull()), lambda x, k: x.withField("number", k))
    return F.when(text.rlike(pattern), numbered).otherwise(F.array().cast(
        "array<struct<kind:string,gap:int,size:int,value:int,number:int>>"))


def _places(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """One row per match with its place in code points; a document without any has one row of nulls."""
    text = F.col("text")
    found = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text")).select(
        "row", "doc_id", "text", F.concat(*[_lengths(text, kind, PATTERNS[kind]) for kind in PATTERNS]).alias("parts"))
    # Paragraphs matter only where parts can meet.
    scopes = F.when(F.size("parts") > 1, _lengths(text, "border", PARAGRAPH_END))
    parts = found.select("row", "doc_id", F.explode_outer(F.concat("parts", F.coalesce(scopes, F.slice("parts", 1, 0)))).alias("part"))
    so_far = Window.partitionBy("row", "part.kind").orderBy("part.number").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("part.gap") + F.col("part.size")).over(so_far)
    short = (F.col("part.kind") == "assign") & (F.col("part.value") < LEAST_VALUE)
    # Rows of a document stay together from here on, so this is the only shuffle.
    return parts.repartition("row").select(
        "row", "doc_id", F.when(short, "short").otherwise(F.col("part.kind")).alias("kind"),
        (end - F.col("part.size")).alias("start"), end.alias("end"))


def _linked(places: DataFrame) -> DataFrame:
    """Adds ``reported``: whether a part counts on its own or meets a complementary one."""
    kind, start, end = F.col("kind"), F.col("start"), F.col("end")
    order = F.array_position(F.array(*map(F.lit, KINDS)), kind)
    document = Window.partitionBy("row").orderBy("start", order, "end")
    scoped = places.withColumn("scope", F.count_if(kind == "border").over(document.rowsBetween(Window.unboundedPreceding, 0)))
    before = Window.partitionBy("row", "scope").orderBy("start", order, "end").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row", "scope").orderBy(F.desc("start"), order.desc(), F.desc("end")).rowsBetween(
        Window.unboundedPreceding, -1)

    def meets(kinds: list[str]) -> Column:
        last, first = F.max(F.when(kind.isin(kinds), end)).over(before), F.min(F.when(kind.isin(kinds), start)).over(after)
        return F.coalesce(start - last <= REACH, F.lit(False)) | F.coalesce(first - end <= REACH, F.lit(False))

    known = kind.isin(BASE_KINDS)
    # A random-looking token inside a certain secret is that secret once more.
    inside = F.coalesce(F.max(F.when(known, end)).over(before) > start, F.lit(False)) | F.coalesce(
        F.min(F.when(known, start)).over(after) < end, F.lit(False))
    weak = kind.isin("short", "random") & meets(PARTNERS) & ~inside
    partner = kind.isin(PARTNERS) & meets(SECRETS)
    return scoped.withColumn("reported", known | weak | partner)


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its ``spans`` (start, end, kind), in the order of their places.

    Places count code points from 0, and ends are exclusive.
    """
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct("start", order.alias("order"), "end", "kind")
    spans = _linked(_places(docs, id_column, text_column)).groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(F.when(F.col("reported"), span))).alias("spans"))
    return spans.select("doc_id", F.transform("spans", lambda x: F.struct(x["start"], x["end"], x["kind"])).alias("spans"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: how many of each certain kind, a digest of their places, and all spans."""
    found = scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda x: x["kind"].isin(BASE_KINDS))
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
