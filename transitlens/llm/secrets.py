"""Credentials in texts, told from copied examples by who owns the texts they stand in.

Candidates are found by pattern. A credential that leaked stands in the texts of one
owner; one from a manual or a template is copied by many. So the hashes of all
candidates are counted by distinct repositories and owners over the whole corpus,
and each place is marked with the outcome. Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.llm.tables import read
from transitlens.plans.storage import shared_root

#: Kind of credential: pattern, the group that holds the secret, its least length.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
    # Tokens that carry their issuer's prefix: GitHub, GitLab, Slack, Stripe, Google, JSON web tokens.
    "issued": (r"(?:gh[opsu]_|github_pat_|glpat-|xox[abprs]-|sk_live_|AIza|eyJ)[A-Za-z0-9_.-]+", 0, 24),
}
#: Kinds reported wherever they stand; the others only where they look live.
ALWAYS = ("assign", "access", "hex")
#: A candidate in the texts of more owners is a copied example.
MOST_OWNERS = 2


def _found(kind: str) -> F.Column:
    """The text's matches of one kind, each with the text between it and the match before (null if none)."""
    pattern, group, least = KINDS[kind]
    if kind == "hex":  # a shorter run never holds a longer one, so the length can go into the pattern
        pattern = f"[0-9a-f]{{{least},}}"
    between = F.split("text", pattern, -1)
    whole, secret = (F.regexp_extract_all("text", F.lit(pattern), F.lit(g)) for g in (0, group))
    matches = F.transform(F.arrays_zip(between.alias("between"), whole.alias("whole"), secret.alias("secret")), lambda m: F.struct(
        F.length(m["between"]).alias("skipped"), F.length(m["whole"]).alias("length"), m["secret"].alias("secret")))
    return F.when(F.col("text").rlike(pattern), F.struct(F.lit(kind).alias("kind"), matches.alias("matches")))


def candidates(docs: DataFrame) -> DataFrame:
    """One row for each candidate of each row of `docs`, and one without a kind for each row that has none.

    start and end are code points, end exclusive.
    """
    kinds = F.filter(F.array(*map(_found, KINDS)), lambda k: k.isNotNull())
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "repository", "owner", "text")
    row = numbered.select("row", "doc_id", "repository", "owner", F.explode_outer(kinds).alias("k"))
    each = row.select("row", "doc_id", "repository", "owner", "k.kind", F.posexplode_outer("k.matches").alias("n", "m"))
    so_far = Window.partitionBy("row", "kind").orderBy("n")
    end = F.sum(F.col("m.skipped") + F.col("m.length")).over(so_far)
    placed = each.where("kind is null or m.length is not null").withColumn("end", end)
    long_enough = F.lit(False)
    for kind, (_, _, least) in KINDS.items():
        long_enough |= (F.col("kind") == kind) & (F.length("m.secret") >= least)
    return placed.select(
        "row", "doc_id", "repository", "owner", F.when(long_enough, F.col("kind")).alias("kind"),
        (F.col("end") - F.col("m.length")).alias("start"), "end",
        # A row without a candidate counts for itself, so that such rows don't meet in one task.
        F.when(long_enough, F.xxhash64("m.secret")).otherwise(F.xxhash64("row")).alias("secret"))


def secret_spans(docs: DataFrame, most_owners: int = MOST_OWNERS) -> DataFrame:
    """(row, doc_id, spans) for each row of `docs` (doc_id, text, repository, owner).

    spans are structs (start, order, kind, end, owners, repositories, live), in order of start
    and then kind; `live` says that at most `most_owners` owners have the secret. A null text is
    an empty one; a null owner or repository counts as one of its own. Rows that repeat an id,
    or lack one, have results of their own; other columns are ignored.
    """
    shared_root(docs.sparkSession)
    spots = candidates(docs).checkpoint()  # few and small, while finding them reads every text
    of = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    known = spots.where("kind is not null").select("secret", of("owner").alias("owner"), of("repository").alias("repository"))
    owners = known.groupBy("secret").agg(F.countDistinct("owner").alias("owners"), F.countDistinct("repository").alias("repositories"))
    order = F.coalesce(*(F.when(F.col("kind") == kind, i) for i, kind in enumerate(KINDS)))
    live = F.col("owners") <= most_owners
    span = F.when(F.col("kind").isin(*ALWAYS) | live, F.struct(
        "start", order.alias("order"), "kind", "end", "owners", "repositories", live.alias("live")))
    return spots.join(owners, "secret", "left").groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(span)).alias("spans"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in the stored documents; a document stands for a repository, its source for the owner."""
    docs = read(spark, tables, "documents").select("doc_id", "text", F.col("doc_id").alias("repository"), F.col("source").alias("owner"))
    base = F.filter("spans", lambda s: s.kind.isin(*ALWAYS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return secret_spans(docs).select(
        "doc_id", *map(count, ALWAYS), F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"),
        F.size(F.filter("spans", lambda s: s.live)).cast("long").alias("n_live"))
