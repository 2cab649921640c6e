"""Jobs over singers and their songs (table ``singers``: name, songs text list, song_picks map)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.parsing import split_fields
from larkspur.sources.tables import read_table

SEARCH_TITLE = "maremdaba nekeremli"


def read_singers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "singers")


def song_list(songs: F.Column) -> F.Column:
    """Split at every comma with no trimming; empty pieces kept; null stays null."""
    return split_fields(songs, ",")


def singer_song_explode(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per listed song piece, with its 0-based position; null lists give no rows."""
    singers = read_singers(spark, base_dir)
    return singers.select("name", F.posexplode(song_list(F.col("songs"))).alias("pos", "song"))


def singer_has_song(spark: SparkSession, base_dir: str, title: str = SEARCH_TITLE) -> DataFrame:
    """Whether each singer's list holds ``title`` exactly; null when the list is null."""
    singers = read_singers(spark, base_dir)
    return singers.select("name", F.array_contains(song_list(F.col("songs")), title).alias("has_song"))


def singer_map_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 'good_song' and 'bad_song' picks from the map column (null when absent)."""
    singers = read_singers(spark, base_dir)
    picks = F.col("song_picks")
    return singers.select("name", F.try_element_at(picks, F.lit("good_song")).alias("good_song"),
                          F.try_element_at(picks, F.lit("bad_song")).alias("bad_song"))


def song_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trimmed, non-empty title: mentions over all rows and distinct singers listing it."""
    singers = read_singers(spark, base_dir)
    songs = (singers.select("name", F.explode(song_list(F.col("songs"))).alias("song"))
             .select("name", F.trim(F.col("song")).alias("song")).where(F.col("song") != ""))
    return songs.groupBy("song").agg(F.count(F.lit(1)).alias("n_mentions"),
                                     F.count_distinct("name").alias("n_singers"))


SINGER_SONG_EXPLODE_SQL = """
SELECT name, CAST(generate_subscripts(string_split(songs, ','), 1) - 1 AS INTEGER) AS pos,
       unnest(string_split(songs, ',')) AS song
FROM singers WHERE songs IS NOT NULL
"""

SINGER_HAS_SONG_SQL = """
SELECT name, list_contains(string_split(songs, ','), 'maremdaba nekeremli') AS has_song FROM singers
"""

SINGER_MAP_LOOKUP_SQL = """
SELECT name, song_picks['good_song'] AS good_song, song_picks['bad_song'] AS bad_song FROM singers
"""

SONG_POPULARITY_SQL = """
WITH pieces AS (SELECT name, trim(unnest(string_split(songs, ','))) AS song FROM singers WHERE songs IS NOT NULL)
SELECT song, count(*) AS n_mentions, count(DISTINCT name) AS n_singers FROM pieces WHERE song <> '' GROUP BY song
"""
