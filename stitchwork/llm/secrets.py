"""Secrets in texts, told apart by who owns them.

Patterns find credentials: assignments such as ``token = "..."``, access key ids, long hexadecimal
strings, and any other long unbroken string with letters and digits. Each value is then counted
across the whole corpus by distinct repositories and distinct owners. A value that several owners
hold is a widely copied example; one that stays with its owner looks live. Of the unbroken strings
only live-looking ones outside the other patterns' matches are reported.

Only hashes of values are compared or written, never the values. Everything runs as DataFrame
expressions: a text is searched where it lies, and only the found spans are shuffled.

Defined cases: a null or empty text has no spans. Repeated rows are each reported, and count once
for their repository and owner. A null owner or repository counts as one of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from stitchwork.llm import corpus

# Kind, pattern, the group that holds the value, and the value's least length.
PATTERNS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
    ("bare", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]{0,64}[0-9])(?=[0-9+/_-]{0,64}[A-Za-z])[A-Za-z0-9+/_-]{20,}", 0, 20),
]
BASE_KINDS = 3
# Owners from which on a value counts as a widely copied example.
COPIED_OWNERS = 3


def _matches(text: Column, order: int) -> Column:
    """The pattern's leftmost matches in turn: the length of the gap before each, its own length,
    and its value's hash. Each search starts where the last match ended."""
    kind, pattern, group, least = PATTERNS[order]
    chained = F.lit(rf"(?s)\G(.*?)({pattern})")
    part = lambda k: F.regexp_extract_all(text, chained, F.lit(k))
    values = part(2 + group)
    found = F.transform(
        F.arrays_zip(part(1).alias("gap"), part(2).alias("match"), values.alias("value")),
        lambda x: F.struct(F.lit(order).alias("kind"), F.length(x["gap"]).alias("gap"), F.length(x["match"]).alias("size"),
                           F.when(F.length(x["value"]) >= least, F.xxhash64(x["value"])).alias("value")))
    return F.when(text.rlike(pattern), found)


def find_secrets(docs: DataFrame, keep: list[str], repository: str = "doc_id", owner: str = "source", into: str = "secrets") -> DataFrame:
    """Every row's ``keep`` columns with ``into``: its spans in order of start, then kind.

    A span has kind (a position in ``PATTERNS``), start and end in code points (end exclusive),
    repositories and owners that hold its value, and live, false for widely copied examples.
    """
    text = F.col("text").cast("string")
    found = F.flatten(F.array_compact(F.array(*[_matches(text, k) for k in range(len(PATTERNS))])))
    rows = corpus.keep_table(docs.select(
        F.struct(*keep).alias("kept"), F.struct(F.col(repository).alias("repository"), F.col(owner).alias("owner")).alias("held"),
        F.monotonically_increasing_id().alias("row"), found.alias("found")), "secret-candidates")
    so_far = Window.partitionBy("row", "kind").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    spans = (rows.select("row", "held", F.posexplode("found").alias("pos", "x")).select("row", "held", "pos", "x.*")
             .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far))
             .where(F.col("value").isNotNull())
             .select("row", "held", "kind", (F.col("end") - F.col("size")).alias("start"), "end", "value"))
    spans = corpus.keep_table(spans, "secret-spans")
    holders = [spans.groupBy("value", f"held.{by}").agg(F.lit(1).alias("one")).groupBy("value").agg(F.count("*").alias(name))
               for by, name in (("repository", "repositories"), ("owner", "owners"))]
    spans = spans.join(holders[0].join(holders[1], "value"), "value")
    spans = spans.withColumn("live", F.col("owners") < COPIED_OWNERS)
    listed = spans.groupBy("row").agg(F.sort_array(F.collect_list(
        F.struct("start", "kind", "end", "repositories", "owners", "live"))).alias("listed"))
    base = F.filter("listed", lambda x: x["kind"] < BASE_KINDS)
    secrets = F.filter("listed", lambda x: (x["kind"] < BASE_KINDS) | (x["live"] & ~F.exists(
        base, lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))))
    return (rows.select("row", "kept").join(listed, "row", "left")
            .select("kept.*", F.coalesce(secrets, F.array().cast(listed.schema["listed"].dataType)).alias(into)))


def redact(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """The text with each live-looking secret replaced by ``mark``."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("done"))

    def step(state: Column, x: Column) -> Column:
        fresh = x["start"] >= state["at"]
        gap = F.substring(text, (state["at"] + 1).cast("int"), (x["start"] - state["at"]).cast("int"))
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"),
                        F.when(fresh, F.concat(state["done"], gap, F.lit(mark))).otherwise(state["done"]).alias("done"))

    live = F.filter(secrets, lambda x: x["live"])
    rest = lambda s: F.concat(s["done"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(live) > 0, F.aggregate(live, start, step, rest)).otherwise(text)


def scan_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Secret spans of every document, with counts of live-looking and widely copied ones."""
    found = find_secrets(corpus.read_documents(spark, folder), ["doc_id"])
    names = F.array(*[F.lit(p[0]) for p in PATTERNS])
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")
    of_kind = lambda k: F.size(F.filter("secrets", lambda x: x["kind"] == k)).cast("long")
    return found.select(
        "doc_id", of_kind(0).alias("n_assign"), of_kind(1).alias("n_access"), of_kind(2).alias("n_hex"),
        F.sha2(joined(F.filter("secrets", lambda x: x["kind"] < BASE_KINDS)), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda x: x["live"])).cast("long").alias("n_live"),
        F.size(F.filter("secrets", lambda x: ~x["live"])).cast("long").alias("n_copied"))
