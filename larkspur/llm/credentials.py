"""Secrets in texts: known formats, and parts of credentials that mean something only together.

Assignments of passwords and tokens, access key ids and long hexadecimal strings are reported
by their format.  Weaker parts (a user name, an address of a service, an opaque token) are
common in harmless text, so they are reported only when their complements lie close by: the
parts of a text are joined with each other over an interval of characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.llm.spans import Kind, add_spans, apart
from larkspur.session import scratch_dir

_ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
FORMATS = [
    Kind("assign", _ASSIGN, lambda v: F.length(F.regexp_extract(v, _ASSIGN, 2)) >= 6),
    Kind("access", r"AKIA[A-Z0-9]++", lambda v: F.length(v) >= 20, needs="AKIA"),
    Kind("hex", r"[0-9a-f]{24,}+"),
]
PARTS = [
    Kind("login", r"(?i:\b(?:user|username|login|client_?id|account)\b)[\"']?\x20*+[:=]\x20*+[^\s\"',;]++"),
    Kind("endpoint", r"\b[a-z][a-z0-9+]{1,9}://[^\s\"'<>]++", needs="://"),
    Kind("opaque", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+",
         lambda v: v.rlike("[0-9]") & v.rlike("[a-z]") & v.rlike("[A-Z]")),
]


def find_secrets(docs: DataFrame, carry: list[str], text: str = "text", scope: int = 300) -> DataFrame:
    """The columns ``carry`` of each row as the struct ``row``, and its spans as the array ``spans``.

    A weak part counts with complements that begin within ``scope`` characters: an opaque
    token with an identifier (access key id or login), a login with a secret, an endpoint
    with both.  Spans are ordered by start, then kind (assign, access, hex, login, endpoint,
    opaque); a null or empty text has none.  Repeated rows are kept.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct(*carry).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    marked = add_spans(rows, "text", [*FORMATS, *PARTS]).withColumn("base", F.concat(*(k.name for k in FORMATS)))
    weak = apart(F.concat(*(k.name for k in PARTS)), F.col("base"))
    order = F.create_map(*(F.lit(x) for i, k in enumerate([*FORMATS, *PARTS]) for x in (k.name, i)))
    placed = F.transform(F.concat("base", weak), lambda s: F.struct(
        s.start.alias("start"), order[s.kind].alias("rank"), s.end.alias("end"), s.kind.alias("kind")))
    path = scratch_dir(spark, "credentials")
    # no texts, only what was found; written once, so the row numbers hold
    marked.select(F.monotonically_increasing_id().alias("at"), "row", placed.alias("found")).write.parquet(path)
    found = spark.read.parquet(path)

    weak_kinds = [k.name for k in PARTS]
    parts = (found.where(F.exists("found", lambda s: s.kind.isin(weak_kinds)))
             .select("at", F.explode("found").alias("s")).select("at", "s.*"))
    near = Window.partitionBy("at").orderBy("start").rangeBetween(-scope, scope)
    close = lambda *kinds: F.max(F.col("kind").isin(*kinds)).over(near)
    linked = (parts.withColumn("identifier", close("access", "login")).withColumn("secret", close("assign", "hex", "opaque"))
              .where(F.when(F.col("kind") == "opaque", F.col("identifier"))
                     .when(F.col("kind") == "login", F.col("secret"))
                     .when(F.col("kind") == "endpoint", F.col("identifier") & F.col("secret")).otherwise(False))
              .groupBy("at").agg(F.collect_list(F.struct("start", "rank", "end", "kind")).alias("linked")))
    known = F.filter("found", lambda s: ~s.kind.isin(weak_kinds))
    spans = F.array_sort(F.concat(known, F.coalesce("linked", F.slice("found", 1, 0))))
    return found.join(linked, "at", "left").select("row", F.transform(spans, lambda s: F.struct(
        s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"))).alias("spans"))
