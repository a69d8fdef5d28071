"""Personal identifiers: known formats, and others learned from the words before them.

E-mail addresses, IP addresses, card numbers and telephone numbers are found by
their format and serve as seeds.  The words in front of an identifier form a
lexical pattern.  Patterns and the identifiers they precede make a graph, and
both sides are scored in turns: a pattern is as good as the share of its
instances that are believed personal, and an instance as good as its best
pattern.  Patterns that end with a high score mark further identifiers, of
formats that no rule describes.

Everything here is made of SQL functions; the text is scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.session import materialize

# Formats of the seeds.  Possessive repeats and the starting conditions keep the
# time linear in the text; they change no match.
FORMATS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]"),
    "card": (r"[0-9](?:[\x20-]?+[0-9])++", r"[0-9](?:[\x20-]?+[0-9]){15}"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
}
# Learned identifiers carry this kind.
LEARNED = "context"

# Mentions for the graph: a telephone number, or whatever stands between spaces and has a digit.
MENTION = r"\+[0-9][\x20().0-9-]+[0-9]|(?<!\S)[^\s0-9]*+[0-9]\S*+"
# Marks around a mention that do not belong to it.
LEADING, TRAILING = r"^[^\p{L}\p{N}+]+", r"[^\p{L}\p{N}]+$"
# Matches of a text are handled in blocks of this many, so that time and memory stay linear in their number.
BLOCK = 256

MIN_CHARS = 6
MIN_DIGITS = 3
ROUNDS = 3
MIN_SEEDS = 5
MIN_SCORE = 0.8


def find_identifiers(
    docs: DataFrame,
    carry: bool = False,
    rounds: int = ROUNDS,
    min_seeds: int = MIN_SEEDS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Spans of personal identifiers in every whole text.

    Returns one row per row of ``docs``: ``doc_id`` and ``spans``, an array of
    ``(kind, start, end)`` in code points, end exclusive, ordered by kind as in
    ``FORMATS`` with learned ones last, then by start.  Learned spans overlap no
    others.  With ``carry`` there is also ``row``, a struct of all columns of
    ``docs``.  A null text has no spans; repeated rows are searched one by one.

    A pattern needs ``min_seeds`` different seeds and a score of ``min_score``.
    """
    text = F.coalesce("text", F.lit(""))
    known = F.concat(*[_format_spans(text, kind) for kind in FORMATS])
    unknown = F.when(F.col("text").rlike("[0-9]"), _mentions(F.col("text"))).otherwise(F.expr(_NO_MENTIONS))
    seeds = F.transform(F.filter("known", lambda k: k["pattern"] != ""), lambda k: _mention(k, F.lit(True)))
    scanned = docs.select(
        F.monotonically_increasing_id().alias("_id"),
        F.struct("doc_id", *([F.struct("*").alias("row")] if carry else [])).alias("doc"),
        text.alias("text"),
        known.alias("known"),
    ).select(
        "_id",
        "doc.*",
        F.transform("known", lambda k: F.struct(*[k[c].alias(c) for c in ("kind", "start", "end")])).alias("known"),
        F.concat(seeds, unknown).alias("mentions"),
    )
    # Written once: the ids below stay with their rows.
    scanned = materialize(scanned, "identifiers")
    mentions = scanned.select("_id", F.explode("mentions").alias("m")).select("_id", "m.*")
    patterns = _score_patterns(mentions, rounds, min_seeds).where(F.col("score") >= min_score)
    learned = (
        mentions.where(~F.col("seed"))
        .join(patterns, "pattern", "left_semi")
        .groupBy("_id")
        .agg(F.array_sort(F.collect_set(F.struct(F.lit(LEARNED).alias("kind"), "start", "end"))).alias("learned"))
    )
    found = scanned.join(learned, "_id", "left")
    spans = F.when(F.col("learned").isNull(), F.col("known")).otherwise(F.concat("known", "learned"))
    return found.select("doc_id", spans.alias("spans"), *(["row"] if carry else []))


def mask_identifiers(docs: DataFrame) -> DataFrame:
    """``docs`` with every identifier in ``text`` replaced by its kind, as in ``<EMAIL>``.

    Columns stay as they are otherwise; a null text stays null.  Of a
    span within another only the outer one counts.  Spans that overlap otherwise
    are both named, and nothing of either stays.
    """
    found = find_identifiers(docs, carry=True)
    text = F.col("row.text")
    ordered = F.array_sort(
        F.transform("spans", lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["kind"].alias("kind")))
    )

    def replace(done, span):
        end = -span["back"]
        begin = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        label = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        parts = F.concat(done["text"], begin, label)
        return F.when(end <= done["at"], done).otherwise(F.struct(parts.alias("text"), end.alias("at")))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    masked = F.aggregate(ordered, start, replace, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    changed = F.when(text.isNull() | (F.size("spans") == 0), text).otherwise(masked)
    return found.select(changed.alias("_text"), "row").select(
        *[F.col("_text").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    )


_NO_MENTIONS = "cast(array() as array<struct<start:int,end:int,instance:bigint,pattern:string,seed:boolean>>)"


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _pieces(text: Column, expression: str) -> Column:
    """Blocks of matches of an expression with the text before each and their positions.

    Splitting at the matches gives the texts in between, one more than there
    are matches; adding up lengths then gives positions in code points.
    """
    matches = F.regexp_extract_all(text, F.lit(expression), F.lit(0))
    between = F.split(text, expression, -1)
    pairs = F.arrays_zip(matches.alias("match"), F.slice(between, 1, F.size(matches)).alias("before"))
    none = F.expr("cast(array() as array<struct<match:string,before:string,start:int>>)")

    def add(done, pair):
        start = done["at"] + F.length(pair["before"])
        entry = F.struct(pair["match"].alias("match"), pair["before"].alias("before"), start.alias("start"))
        return F.struct((start + F.length(pair["match"])).alias("at"), F.concat(done["found"], F.array(entry)).alias("found"))

    def add_block(done, block):
        placed = F.aggregate(block, F.struct(done["at"].alias("at"), none.alias("found")), add)
        return _let(placed, lambda p: F.struct(p["at"].alias("at"), F.concat(done["blocks"], F.array(p["found"])).alias("blocks")))

    starts = lambda entries: F.sequence(F.lit(1), F.greatest(F.size(entries), F.lit(1)), F.lit(BLOCK))
    blocks = _let(pairs, lambda entries: F.transform(starts(entries), lambda i: F.slice(entries, i, BLOCK)))
    return F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.slice(F.array(none), 1, 0).alias("blocks")), add_block)["blocks"]


def _format_spans(text: Column, kind: str) -> Column:
    expression, hint = FORMATS[kind]
    spans = F.transform(
        F.filter(F.flatten(_pieces(text, expression)), lambda p: _is_valid(kind, p["match"])),
        lambda p: F.struct(
            F.lit(kind).alias("kind"),
            p["start"].alias("start"),
            (p["start"] + F.length(p["match"])).alias("end"),
            F.xxhash64(p["match"]).alias("instance"),
            _last_words(p["before"]).alias("pattern"),
        ),
    )
    none = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,instance:bigint,pattern:string>>)")
    return F.when(text.rlike(hint), spans).otherwise(none)


def _is_valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        part = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "card":
        return F.length(digits).between(16, 19) & (_luhn_sum(digits) % 10 == 0)
    return F.lit(True)


def _luhn_sum(digits: Column) -> Column:
    """Sum of the digits, every second one from the right doubled and its own digits added."""

    def add(total, place):
        digit = F.substring(digits, F.length(digits) - place, F.lit(1)).cast("int")
        doubled = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.least(F.length(digits), F.lit(19)) - 1), F.lit(0), add)


def _last_words(text: Column) -> Column:
    """The last two words before an identifier, in lower case and with single spaces."""
    return F.lower(F.substring_index(F.trim(F.regexp_replace(text, r"\s+", " ")), " ", -2))


def _mention(m: Column, seed: Column) -> Column:
    return F.struct(*[m[c].alias(c) for c in ("start", "end", "instance", "pattern")], seed.alias("seed"))


def _mentions(text: Column) -> Column:
    """Identifier-like strings outside the ``known`` ones, with their positions and the two words before them."""

    def mention(p):
        lead = F.length(F.regexp_extract(p["match"], LEADING, 0))
        core = F.regexp_replace(F.regexp_replace(p["match"], LEADING, ""), TRAILING, "")
        start = p["start"] + lead
        return F.struct(
            start.alias("start"),
            (start + F.length(core)).alias("end"),
            F.xxhash64(core).alias("instance"),
            _last_words(p["before"]).alias("pattern"),
        )

    def overlapping(spans, start, end):
        return F.filter(spans, lambda k: (k["start"] < end) & (start < k["end"]))

    def mentions_of(block):
        last = F.get(block, F.size(block) - 1)
        near = overlapping(F.col("known"), F.get(block, F.lit(0))["start"], last["start"] + F.length(last["match"]))
        long = F.filter(
            block,
            lambda p: (F.length(p["match"]) >= MIN_CHARS)
            & (F.length(F.regexp_replace(p["match"], "[^0-9]", "")) >= MIN_DIGITS),
        )
        placed = F.transform(long, lambda p: _let(mention(p), lambda m: _mention(m, F.lit(False))))
        return _let(near, lambda spans: F.filter(placed, lambda m: F.size(overlapping(spans, m["start"], m["end"])) == 0))

    return F.filter(F.flatten(F.transform(_pieces(text, MENTION), mentions_of)), lambda m: m["pattern"] != "")


def _score_patterns(mentions: DataFrame, rounds: int, min_seeds: int) -> DataFrame:
    """``pattern`` and ``score`` from the graph of patterns and instances.

    Each turn is two aggregations and two joins over the distinct edges.  Seeds
    stay at 1, other instances take the score of their best pattern.  One is
    added to a pattern's number of instances, so that few examples prove little.
    """
    edges = mentions.groupBy("pattern", "instance").agg(F.max(F.col("seed").cast("double")).alias("seed"))
    supported = edges.groupBy("pattern").agg(F.sum("seed").alias("seeds")).where(F.col("seeds") >= min_seeds)
    edges = materialize(edges.join(supported.select("pattern"), "pattern", "left_semi"), "pattern-graph")
    believed = edges.withColumn("belief", F.col("seed"))
    for _ in range(rounds):
        scores = believed.groupBy("pattern").agg((F.sum("belief") / (F.count("*") + 1)).alias("score"))
        instances = edges.join(scores, "pattern").groupBy("instance").agg(F.max("score").alias("best"))
        believed = edges.join(instances, "instance").withColumn("belief", F.greatest("seed", "best"))
        believed = materialize(believed.drop("best"), "pattern-graph")
    return believed.groupBy("pattern").agg((F.sum("belief") / (F.count("*") + 1)).alias("score"))
