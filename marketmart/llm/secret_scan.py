"""Find credentials in texts and tell real ones from examples by who holds them.

Patterns propose candidates. How many owners and repositories hold the same
value then says what it is: a value that many owners copied, or that stands in
many repositories, is an example from some manual; one that a single owner has in
few places looks live. Long random strings that no pattern names count as secrets
only if they look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart.llm.tables import read_table
from marketmart.session import stored

EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 10
# Random strings switch between small letters, capitals and digits at 62 % of their characters; paths and names rarely do.
SWITCH = r"[a-z](?=[A-Z0-9])|[A-Z](?=[a-z0-9])|[0-9](?=[A-Za-z])"
SWITCH_SHARE = 0.35

# Kind, pattern, group that holds the value, fewest characters of the value.
PATTERNS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
MIXED = ("mixed", r"[A-Za-z0-9+/_-]{24,}", 0, 24)
KINDS = [*PATTERNS, MIXED]
_ROW = ["doc_id", "row_hash"]


def _matches(number: int) -> Column:
    """The matches of one kind, each with the length of the text between it and the one before."""
    matches, none = F.col(f"matches{number}"), F.array().cast("array<string>")
    gaps = F.when(F.size(matches) > 0, F.split("text", KINDS[number][1], -1)).otherwise(none)
    pairs = F.zip_with(matches, gaps, lambda match, gap: F.struct(match.alias("match"), F.length(gap).alias("gap")))
    return F.transform(pairs, lambda x, i: F.struct(
        F.lit(number).alias("kind"), i.alias("turn"), x["match"].alias("match"), x["gap"].alias("gap")))


def candidates(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """Every match of every pattern with its code-point position (end exclusive) and the hash of its value.

    Spark returns the matches and the text between them; adding up their
    lengths gives the positions.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_hash"), text.alias("text"),
                       F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner"),
                       *[F.regexp_extract_all(text, F.lit(k[1]), F.lit(0)).alias(f"matches{n}") for n, k in enumerate(KINDS)])
    each = (rows.where(" or ".join(f"size(matches{n}) > 0" for n in range(len(KINDS))))
            .select(*_ROW, "repository", "owner", F.inline(F.concat(*[_matches(n) for n in range(len(KINDS))])))
            .where("match is not null").distinct())
    so_far = Window.partitionBy(*_ROW, "kind").orderBy("turn")
    end = F.sum(F.col("gap") + F.length("match")).over(so_far)
    value = F.col("match")
    for number, (_, pattern, group, _) in enumerate(KINDS):
        if group:
            value = F.when(F.col("kind") == number, F.regexp_extract("match", pattern, group)).otherwise(value)
    fewest = F.get(F.array(*[F.lit(k[3]) for k in KINDS]), F.col("kind"))
    is_random = F.regexp_count("match", F.lit(SWITCH)) >= SWITCH_SHARE * F.length("match")
    is_mixed = F.col("match").rlike("[0-9]") & F.col("match").rlike("[a-z]") & F.col("match").rlike("[A-Z]") & is_random
    return (each.withColumn("end", end).withColumn("start", F.col("end") - F.length("match"))
            .withColumn("value", value).where(F.length("value") >= fewest)
            .where((F.col("kind") < len(PATTERNS)) | is_mixed)
            .select(*_ROW, "repository", "owner", "kind", "start", "end", F.sha2("value", 256).alias("value_hash")))


def ownership(found: DataFrame) -> DataFrame:
    """Distinct owners and repositories that hold each value."""
    return (found.groupBy("value_hash", "owner", "repository").agg(F.lit(1).alias("one"))
            .groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"))
            .groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))


def find_secrets(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """One row per secret: ``doc_id``, ``row_hash``, kind, position, owners, repositories and ``use``.

    ``use`` is ``example`` for a value that ``EXAMPLE_OWNERS`` owners or
    ``EXAMPLE_REPOSITORIES`` repositories have, ``live`` for one that a single
    owner has in fewer, else ``shared``. Matches of a named pattern
    are all kept; mixed strings only if live and apart from named matches.
    """
    found = stored(candidates(docs, repository, owner), "secret-candidates")
    held = stored(ownership(found), "secret-owners")
    named = F.col("kind") < len(PATTERNS)
    row = Window.partitionBy(*_ROW).orderBy("start", "kind")
    before = F.max(F.when(named, F.col("end"))).over(row.rowsBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(named, F.col("start"))).over(row.rowsBetween(0, Window.unboundedFollowing))
    copied = (F.col("owners") >= EXAMPLE_OWNERS) | (F.col("repositories") >= EXAMPLE_REPOSITORIES)
    use = F.when(copied, "example").when(F.col("owners") <= 1, "live").otherwise("shared")
    clear = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    return (found.join(held, "value_hash").withColumn("use", use).withColumn("clear", clear)
            .where(named | (F.col("clear") & (F.col("use") == "live")))
            .select(*_ROW, "kind", F.get(F.array(*[F.lit(k[0]) for k in KINDS]), F.col("kind")).alias("name"),
                    "start", "end", "owners", F.col("repositories"), "use"))


def scan_secrets(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """One row per row of ``docs`` with its secrets counted and listed as ``kind:start:end``.

    NULL and empty texts have none. A missing owner or repository counts as
    one owner or repository. Repeated rows each get the same result.
    """
    spans = F.array_sort(F.collect_list(F.struct("start", "kind", "name", "end")))

    def listed(of):
        return F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])), ",")

    found = (find_secrets(docs, repository, owner).groupBy(F.col("doc_id").alias("id"), "row_hash")
             .agg(*[F.count_if(F.col("kind") == n).alias(f"n_{k[0]}") for n, k in enumerate(PATTERNS)],
                  *[F.count_if(F.col("use") == u).alias(f"n_{u}") for u in ("live", "shared", "example")], spans.alias("found"))
             .withColumn("base", listed(F.filter("found", lambda s: s["kind"] < len(PATTERNS))))
             .withColumn("spans", listed(F.col("found"))))
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"))
    counts = [f"n_{k[0]}" for k in PATTERNS], ["n_live", "n_shared", "n_example"]
    first, last = ([F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in part] for part in counts)
    return (rows.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("row") == F.col("row_hash")), "left")
            .select("doc_id", *first, F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
                    F.coalesce("spans", F.lit("")).alias("spans"), *last))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document; a source stands for an owner and a document for a repository."""
    return scan_secrets(read_table(spark, folder, "documents"), repository="doc_id", owner="source")
