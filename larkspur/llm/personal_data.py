"""Personal data in texts: known formats, then identifiers that stand where known ones stand.

E-mail addresses, network addresses, card and phone numbers are found by their format.  They
are the seeds of a bootstrap: the word before a seed (a cue such as ``mail:``) is a lexical
pattern.  Cues and the identifier-like tokens after them form a graph, scored in turns: a cue
is as good as the share of its occurrences that precede a known identifier, a token as good
as its best other cue, so no cue vouches for itself.  Tokens after a trusted cue are reported as well, as kind ``context``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.llm.spans import Kind, add_spans, apart, each_run, mask
from larkspur.session import scratch_dir

BLANK = r"\x20\x09-\x0D"


def passes_luhn(value: Column) -> Column:
    """Whether the digits in ``value`` satisfy the check sum of card numbers."""
    digits = F.reverse(F.split(F.regexp_replace(value, "[^0-9]", ""), ""))
    total = F.aggregate(
        F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int"))),
        F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def digit_count(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


# Possessive quantifiers keep matching linear; \G and the look-behind skip starts inside a run that has failed.
FORMATS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", needs="@"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
         lambda v: v.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         lambda v: digit_count(v).between(13, 19) & passes_luhn(v)),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: digit_count(v).between(9, 15), needs="+"),
]
#: A word with a digit or an at sign, without punctuation at its end.
TOKEN = Kind("token", rf"(?<![^{BLANK}])[^{BLANK}0-9@]*+[0-9@](?:[^{BLANK}]*[^{BLANK}.,;:!?)\"'])?")
#: The word before each word that holds a token.
AHEAD = rf"(?<![^{BLANK}])([^{BLANK}]++)[{BLANK}]++(?=[^{BLANK}0-9@]*+[0-9@])"

#: A token with the word before it, and a span with its cue, which may be ``joined`` to it.
CUED = "struct<kind:string,start:int,end:int,value:string,cue:string>"
PLACE = "struct<kind:string,start:int,end:int,value:string,cue:string,joined:boolean>"


def find_personal_data(docs: DataFrame, carry: list[str], text: str = "text", turns: int = 3,
                       confidence: float = 0.5, support: int = 3) -> DataFrame:
    """The columns ``carry`` of each row as the struct ``row``, and its spans as the array ``spans``.

    ``support``: distinct identifiers that must follow a cue; ``confidence``: share of a
    cue's occurrences that must precede identifiers.  Spans are ordered by kind (email, ip,
    card, phone, context), then start; a null or empty text has none.  Repeated rows are
    kept.  A cue is the whole word before an identifier, or what the identifier is joined to.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct(*carry).alias("row"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    marked = add_spans(rows, "text", [*FORMATS, TOKEN])
    base = F.concat(*(F.col(k.name) for k in FORMATS))
    # each word with a token has one before it, but for the first word of a text
    marked = marked.withColumn("base", base).withColumn("ahead", F.regexp_extract_all("text", F.lit(AHEAD), F.lit(1)))
    ahead = F.concat(F.array_repeat(F.lit(""), F.size("token") - F.size("ahead")), "ahead")
    marked = marked.withColumn("token", F.zip_with("token", ahead, lambda t, cue: F.struct(
        t.kind.alias("kind"), t.start.alias("start"), t.end.alias("end"), t.value.alias("value"), cue.alias("cue"))))
    others = apart(F.col("token"), F.col("base"), CUED)
    # an identifier that begins a word has the cue of the token there
    word_before = lambda s, near: F.get(near, (F.array_position(near.start, s.start) - 1).cast("int")).cue
    place = lambda s, cue, joined: F.struct(
        s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"), F.lower(s.value).alias("value"),
        F.lower(F.coalesce(cue, F.lit(""))).alias("cue"), joined.alias("joined"))
    placed = F.concat(
        each_run(F.col("base"), F.col("token"), lambda run, near: F.transform(run, lambda s: place(
            s, F.when(s.before != "", s.before).otherwise(word_before(s, near)), s.before != "")), PLACE),
        F.transform(others, lambda t: place(t, t.cue, F.lit(False))))
    path = scratch_dir(spark, "identifiers")
    # without texts unless they are carried; written once, so the row numbers hold
    marked.select(F.monotonically_increasing_id().alias("at"), "row", placed.alias("found")).write.parquet(path)
    found = spark.read.parquet(path)

    places = found.select("at", F.explode("found").alias("s")).select("at", "s.*").where("cue != ''")
    edges = places.groupBy("cue", "value").agg(
        F.max(F.when(F.col("kind") != "token", 1.0).otherwise(0.0)).alias("seed"), F.count("*").alias("times"),
        F.count_if("joined").alias("joined"))
    cues = (edges.groupBy("cue").agg(F.sum("seed").alias("seeds"), F.sum("joined").alias("inside"))
            .where(F.col("seeds") >= support).select("cue", "inside"))
    # how often each cue occurs at all, as a word or joined to an identifier: words are counted per task before they are shuffled
    words = rows.select(F.explode(F.split(F.lower("text"), rf"[{BLANK}]+")).alias("cue")).groupBy("cue").count()
    edges_path = scratch_dir(spark, "cues")
    occurrences = cues.join(words, "cue").select("cue", (F.col("count") + F.col("inside")).alias("count"))
    edges.join(occurrences, "cue").write.parquet(edges_path)
    edges = spark.read.parquet(edges_path)
    scored = edges.withColumn("score", F.col("seed"))
    share = (F.sum(F.col("score") * F.col("times")) / F.max("count")).alias("trust")
    for _ in range(turns):
        trust = scored.groupBy("cue").agg(share)
        rated = edges.join(trust, "cue")
        best = rated.groupBy("value").agg(F.max("seed").alias("known"), F.max(F.struct("trust", F.col("cue").alias("by"))).alias("best"))
        second = (rated.join(best, "value").where(F.col("cue") != F.col("best.by")).groupBy("value").agg(F.max("trust").alias("next")))
        other = F.when(F.col("cue") != F.col("best.by"), F.col("best.trust")).otherwise(F.coalesce("next", F.lit(0.0)))
        scored = edges.join(best, "value").join(second, "value", "left").withColumn(
            "score", F.greatest("known", F.least(other, F.lit(1.0)))).select("cue", "value", "seed", "times", "count", "score")
    trusted = scored.groupBy("cue").agg(share).where(F.col("trust") >= confidence).select("cue")
    unseen = (places.where("kind = 'token'").join(trusted, "cue").groupBy("at")
              .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("unseen")))
    plain = lambda kind: lambda s: F.struct(kind(s).alias("kind"), s.start.alias("start"), s.end.alias("end"))
    known = F.transform(F.filter("found", lambda s: s.kind != "token"), plain(lambda s: s.kind))
    more = F.transform(F.coalesce("unseen", F.array().cast("array<struct<start:int,end:int>>")),
                       plain(lambda s: F.lit("context")))
    return found.join(unseen, "at", "left").select("row", F.concat(known, more).alias("spans"))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, such as ``[EMAIL]``."""
    found = find_personal_data(docs, [f"`{c}`" for c in docs.columns], text)
    masked = mask(F.col(f"row.`{text}`"), F.col("spans"))
    return found.select(*(masked.alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns))
