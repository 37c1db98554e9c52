"""Allow and block rules for web addresses, held in a cascade of Bloom filters.

A rule such as ``example.net/en/`` is a host with the start of a path. An address can only meet
rules that equal one of its keys: an ending of its host, at a dot, with a start of its path. The
keys of all addresses are known before the first is judged, so the filters can be made exact for
them: the first filter holds the rules, the second the keys that the first one wrongly accepts, the
third the rules that the second one wrongly accepts, and so on until no mistake is left. Judging an
address then takes a few bit tests, with no join and no shuffle.

Everything runs as DataFrame expressions. The filters reach the tasks as scalar subqueries. Their
size follows the number of rules, not of addresses, and is checked; rules for which they would get
too large are joined instead.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import tables

LARGEST_FILTER = 8 << 20  # bytes
MOST_SHAPES = 32
# An address: anything up to the first ://, the host, the path.
ADDRESS = r"://([^/?#]*)([^?#]*)"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """The host, with A-Z lower-cased, and the path; both empty without a url or a ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, ADDRESS, i), F.lit("")) for i in (1, 2))
    return F.translate(host, LETTERS, LETTERS.lower()), path


@dataclass
class Level:
    """One Bloom filter: a one-row table with its bits in 64-bit words."""

    table: DataFrame
    seed: int
    bits: int
    hashes: int

    @classmethod
    def of(cls, keys: DataFrame, count: int, hashes: int, seed: int) -> Level:
        """Encode the column ``key``, with as many bits as make half of them ones."""
        spark = keys.sparkSession
        level = cls(keys, seed, 64 * math.ceil(count * hashes / math.log(2) / 64), hashes)
        ones = keys.select(F.explode(F.array(*level._places(F.col("key")))).alias("place"))
        words = (
            ones.select((F.col("place") / 64).cast("long").alias("word"), F.expr("shiftleft(1L, int(place % 64))").alias("ones"))
            .unionAll(spark.range(level.bits // 64).select("id", F.lit(0).cast("long")))
            .groupBy("word")
            .agg(F.bit_or("ones").alias("ones"))
            .agg(F.array_sort(F.collect_list(F.struct("word", "ones")))["ones"].alias("words"))
        )
        level.table = tables.stored(words, "bloom-filter")
        return level

    def _places(self, key: Column) -> list[Column]:
        value = F.xxhash64(F.lit(self.seed), key)
        step = F.shiftrightunsigned(value, 32)
        first = value.bitwiseAND(F.lit(0xFFFFFFFF))
        return [(first + step * i) % self.bits for i in range(self.hashes)]

    def accepts(self, key: Column) -> Column:
        words = self.table.scalar()
        found = F.lit(True)
        for place in self._places(key):
            word = F.get(words, (place / 64).cast("int"))
            found &= F.getbit(word, (place % 64).cast("int")) == 1
        return found


@dataclass
class Cascade:
    """Exact membership of a set of keys, for every key of the universe it was built over."""

    levels: list[Level]

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame) -> Cascade:
        """``listed`` and ``universe`` have a column ``key``; repeated keys count once."""
        listed = listed.where("key IS NOT NULL").distinct()
        count = listed.count()
        if not count:
            return cls([])
        size = universe.select(F.approx_count_distinct("key")).first()[0]
        # wrongly accepted keys should not outnumber the listed ones
        hashes = max(4, math.ceil(math.log2(max(size / count, 1))))
        levels = [Level.of(listed, count, hashes, 0)]
        wrong = (
            universe.where(levels[0].accepts(F.col("key")))
            .select("key", F.lit(False).alias("listed"))
            .unionAll(listed.select("key", F.lit(True)))
            .groupBy("key")
            .agg(F.max("listed").alias("listed"))
            .where("NOT listed")
            .select("key")
        )
        encoded = listed
        while count := (wrong := tables.stored(wrong, "wrongly-accepted")).count():
            levels.append(Level.of(wrong, count, 4, len(levels)))
            encoded, wrong = wrong, encoded.where(levels[-1].accepts(F.col("key")))
        return cls(levels)

    def holds(self, key: Column) -> Column:
        """Whether the key is listed. The first filter that turns it down decides: one that holds
        listed keys means no, one that holds others means yes."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for i in reversed(range(len(self.levels))):
            answer = F.when(self.levels[i].accepts(key), answer).otherwise(F.lit(i % 2 == 1))
        return answer


def _keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> list[Column]:
    """The keys of an address that have as many host labels and path characters as some rule."""
    labels = F.size(F.split(host, r"\."))
    return [
        F.when(
            (labels >= n) & (F.length(path) >= size),
            F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, size)),
        )
        for n, size in shapes
    ]


def _longest(keys: list[Column]) -> Column:
    return F.array_max(F.array(*(F.when(k.isNotNull(), F.struct(F.length(k).alias("length"), k.alias("key"))) for k in keys)))["key"]


def _joined(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule of each address by a join, for very many or very varied rules."""
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("size")).distinct()
    shapes = shapes.agg(F.collect_list(F.struct("labels", "size")).alias("shapes"))
    labels = F.size(F.split("host", r"\."))
    keys = (
        pages.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(tables.stored(shapes, "rule-shapes").scalar()).alias("s"))
        .where((labels >= F.col("s.labels")) & (F.length("path") >= F.col("s.size")))
        .select("host", "path", F.expr("substring_index(host, '.', -s.labels) || left(path, s.size)").alias("key"))
    )
    found = keys.join(rules.select("key"), "key").groupBy("host", "path").agg(F.max_by("key", F.length("key")).alias("rule"))
    return pages.join(found, ["host", "path"], "left")


def judge(
    pages: DataFrame, rules: DataFrame, url: str = "url", largest_filter: int = LARGEST_FILTER, most_shapes: int = MOST_SHAPES
) -> DataFrame:
    """Apply the longest fitting rule to every address.

    ``rules`` has the columns ``rule`` (a host and a path, like ``example.net/en/``) and ``block``
    (a boolean). A rule fits its host and all subdomains, if the path starts with the rule's. Returns
    one row per input row: ``row`` (the input row, with any extra columns), ``host``, ``path``,
    ``rule`` and ``blocked``. Without a fitting rule, the rule is null and the address is not
    blocked; that holds for null and empty addresses and for those without ``://``. Of rules that
    are listed twice, one that blocks counts. Null rules are left out, and so is ``block`` when null.

    Rules differ in the number of labels of their host and in the length of their path. With over
    ``most_shapes`` such pairs, or with filters of over ``largest_filter`` bytes, a join takes the
    place of the filters, with the same result.
    """
    host, path = host_and_path(F.col(f"`{url}`"))
    pages = pages.select(F.struct(*(F.col(f"`{c}`") for c in pages.columns)).alias("row"), host.alias("host"), path.alias("path"))
    host, path = (F.regexp_extract("rule", "(?s)^([^/]*)(.*)$", i) for i in (1, 2))
    rules = (
        rules.where("rule IS NOT NULL AND block IS NOT NULL")
        .groupBy("rule")
        .agg(F.max("block").alias("block"))
        .select(F.translate(host, LETTERS, LETTERS.lower()).alias("host"), path.alias("path"), "block")
        .withColumn("key", F.concat("host", "path"))
    )
    count = rules.count()
    if not count:
        return pages.select("*", F.lit(None).cast("string").alias("rule"), F.lit(False).alias("blocked"))
    # a rule takes about 1.5 bits for each halving of the wrongly accepted keys, so 40 are plenty
    kinds = rules.select(F.size(F.split("host", r"\.")), F.length("path")).distinct().limit(most_shapes + 1).collect()
    if len(kinds) > most_shapes or count * 40 > largest_filter * 8:
        blocks = rules.groupBy(F.col("key").alias("rule")).agg(F.max("block").alias("blocked"))
        return (
            _joined(pages, rules)
            .join(blocks, "rule", "left")
            .select("row", "host", "path", "rule", F.coalesce("blocked", F.lit(False)).alias("blocked"))
        )
    keys = _keys(F.col("host"), F.col("path"), [tuple(k) for k in kinds])
    universe = pages.select(F.explode(F.array(*keys)).alias("key")).where("key IS NOT NULL")
    listed = Cascade.build(rules.select("key"), universe)
    blocking = Cascade.build(rules.where("block").select("key"), rules.select("key"))
    longest = _longest([F.when(listed.holds(k), k) for k in keys])
    blocked = F.col("rule").isNotNull() & blocking.holds(F.col("rule"))
    return pages.select("*", longest.alias("rule")).select("*", blocked.alias("blocked"))


RULES = """
SELECT * FROM VALUES
  ('net/', true),
  ('example.net/en/', false),
  ('example.com/de/', true),
  ('org/fr/', false)
AS rules(rule, block)
"""


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The host and path of every page's address, the rule that applies to it, and the verdict."""
    pages = tables.read(spark, data_dir, "pages").select("page_id", "url")
    return judge(pages, spark.sql(RULES)).select(
        "row.page_id", "host", "path", "rule", F.when(F.col("blocked"), "block").otherwise("allow").alias("verdict")
    )


PAGE_VERDICTS_SQL = """
WITH parts AS (
  SELECT page_id,
         translate(coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', 1), ''),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', 2), '') AS path
  FROM pages),
rules(rule_host, rule_path, verdict) AS (
  VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
fitting AS (
  SELECT host, path, max_by(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
         max_by(verdict, length(rule_host || rule_path)) AS verdict
  FROM (SELECT DISTINCT host, path FROM parts), rules
  WHERE (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
  GROUP BY host, path)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM parts LEFT JOIN fitting USING (host, path)
"""
