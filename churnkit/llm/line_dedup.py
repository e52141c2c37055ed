"""Removal of lines that an earlier line repeats or nearly repeats.

Lines are sets of words, and two lines match if their sets have a Jaccard
similarity of at least ``threshold``. The exact set-similarity join orders each
line's words by rarity over the corpus. Lines that match must share one of
their first few, rarest words (prefix filter), be about as long (length
filter), and have enough words left from their first shared one on (positional
filter). Each line also carries 64 bits of which every word flips one: lines
cannot differ in fewer words than in bits. Long lines carry 128, since in 64 they
would look alike whatever their words. Only pairs that pass are verified.

Equal lines count once, however many documents hold them. Lines that share a
rare word are few and are all compared. Of the lines that share a frequent word,
each is first tried against the earliest one alone. What matches that
line is settled, so variants of one line are not compared with each other; only
the lines left over meet all others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.expressions import WHITE_SPACE, let, words
from churnkit.llm.shared import new_folder

THRESHOLD = 0.8
#: Places in the tables of frequent words and of wanted lines. Their size is fixed: more wanted lines than places make
#: their table less selective, never wrong.
SLOTS = 1 << 23
#: A word is frequent if it makes up at least one part in so many of the corpus, and occurs at least ``FEW`` times.
#: There are never more frequent words than that, whatever the size of the corpus, so they do not crowd the table.
PARTS = 1 << 20
FEW = 64
#: Bits of a word's hash; the bits above them hold its frequency level.
WORD_BITS = 58
#: Frequent words have this level or a higher one.
FREQUENT = 5
#: Stands for a missing ``doc_id``.
NO_ID = -(1 << 63)
#: Lines of more words than this are long.
LONG = 64
ENTRY = ("doc", "n", "size", "i", "flipped", "flipped_odd")


def _doc() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))


def _lines(documents: DataFrame) -> DataFrame:
    """Every line that has a word: its place (document and line number), hash and text."""
    split = documents.select(_doc().alias("doc"), F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("n", "line"))
    return split.where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).select("doc", "n", F.xxhash64("line").alias("id"), "line")


def _shift(name: str, value: Column, by: Column) -> Column:
    return F.call_function(name, value, by.cast("int"))


def _place(id: Column, bits: int) -> tuple[Column, Column]:
    """Which long of a table with values of 1, 2, 4 or more ``bits`` holds the slot of ``id``, and from which bit on."""
    longs = SLOTS * bits // 64
    to_first_bit = longs.bit_length() - bits.bit_length()
    return id.bitwiseAND(longs - 1), F.shiftrightunsigned(id, to_first_bit).bitwiseAND(64 - bits)


def _table(slots: DataFrame, value: Column, bits: int) -> Column:
    """A scalar array of longs that holds ``value``, ``bits`` wide, for each slot ``id``, and 0 for all others."""
    each = 64 // bits
    at, first_bit = _place(F.col("id"), bits)
    filled = slots.groupBy(at.alias("at")).agg(F.bit_or(_shift("shiftleft", value.cast("long"), first_bit)).alias("bits"))
    every = slots.sparkSession.range(SLOTS // each).join(filled, F.col("id") == F.col("at"), "left")
    return every.agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))).getField("bits")).scalar()


def _slot(id: Column) -> Column:
    return id.bitwiseAND(SLOTS - 1)


def _look_up(table: Column, id: Column, bits: int) -> Column:
    at, first_bit = _place(id, bits)
    return _shift("shiftright", F.get(table, at.cast("int")), first_bit).bitwiseAND((1 << bits) - 1)


def _holding(rows: DataFrame, id: Column, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``id`` may be among the ``wanted`` ids, and rows whose ``id`` is not."""
    found = _look_up(_table(wanted.select(_slot(F.col("id")).alias("id")), F.lit(1), 1), id, 1)
    return rows.where(found == 1), rows.where(found == 0)


def _word_levels(documents: DataFrame) -> Column:
    """For each slot of word hashes the level of its most frequent word.

    Level 0 is for words that occur once, 15 for the most frequent ones, and
    each level between them for words twice as frequent as the last.
    """
    words_found = documents.select(F.explode(F.split("text", WHITE_SPACE)).alias("w")).where("w <> ''")
    counts = words_found.groupBy(F.shiftrightunsigned(F.xxhash64("w"), 6).alias("word")).agg(F.count("*").alias("n")).where("n > 1")
    folder = new_folder(documents.sparkSession, "word-counts")
    counts.write.parquet(folder)
    counts = documents.sparkSession.read.parquet(folder)
    least = counts.agg(F.greatest(F.sum("n") / PARTS, F.lit(FEW))).scalar()
    level = F.floor(F.log2(F.col("n") / least)) + FREQUENT
    slots = counts.select(_slot(F.col("word")).alias("id"), F.greatest(F.lit(1), F.least(level, F.lit(15))).alias("level"))
    return _table(slots.groupBy("id").agg(F.max("level").alias("level")), F.col("level"), 4)


def _tokens(line: Column, levels: Column) -> Column:
    """The distinct words of a line as numbers, rarest first; the order is the same for all lines.

    Words that occur once in the corpus come first and have level 0.
    """
    number = lambda w: F.shiftrightunsigned(F.xxhash64(w), 6)
    hashes = F.array_distinct(F.array_remove(F.transform(F.split(line, WHITE_SPACE), number), number(F.lit(""))))
    return F.sort_array(F.transform(hashes, lambda h: F.shiftleft(_look_up(levels, h, 4), WORD_BITS).bitwiseOR(h)))


def _flipped(tokens: Column, flip: Callable[[Column], Column] = lambda t: F.lit(1).cast("long")) -> Column:
    """A long in which each word flips one bit, if ``flip`` is 1 for it and not 0."""
    return F.aggregate(tokens, F.lit(0).cast("long"), lambda bits, t: bits.bitwiseXOR(_shift("shiftleft", flip(t), t.bitwiseAND(63))))


def _odd(token: Column) -> Column:
    """1 for half of all words, 0 for the others."""
    return F.shiftright(token, 6).bitwiseAND(1)


def _least_difference(a: dict[str, Column], b: dict[str, Column]) -> Column:
    """In how many words two lines differ at least; for long lines, odd words and the others are looked at apart."""
    every, odd = (a[c].bitwiseXOR(b[c]) for c in ("flipped", "flipped_odd"))
    apart = F.bit_count(odd) + F.bit_count(every.bitwiseXOR(odd))
    return F.when((a["size"] > LONG) & (b["size"] > LONG), apart).otherwise(F.bit_count(every))


def _entries(lines: DataFrame, levels: Column, threshold: float) -> DataFrame:
    """A row for each word by which a line can be found: the word, the line's place and size, and the word's position."""
    size = F.size("t")
    prefix = size - F.ceil(size * threshold - 1e-9).cast("int") + 1
    tokens = lines.withColumn("levels", levels).select("doc", "n", _tokens(F.col("line"), F.col("levels")).alias("t"))
    odd = F.when(size > LONG, _flipped(F.col("t"), _odd)).otherwise(F.lit(0))
    once = tokens.select("doc", "n", "t", size.alias("size"), _flipped(F.col("t")).alias("flipped"), odd.alias("flipped_odd"))
    found = once.select("*", F.posexplode(F.slice("t", F.lit(1), prefix)).alias("i", "word"))
    return found.where(F.col("word") >= 1 << WORD_BITS).select("word", *ENTRY)  # a word that occurs once leads to no other line


def _pairs(earlier: DataFrame, later: DataFrame, threshold: float, any_word: bool = False) -> DataFrame:
    """Places of lines that share a word and pass all filters.

    Lines that match pass at the first word they share, or else at
    ``any_word`` that both can be found by.
    """
    a, b = ({c: F.col(f"{side}.{c}") for c in ENTRY} for side in "ab")
    least = F.ceil((a["size"] + b["size"]) * (threshold / (1 + threshold)) - 1e-9)
    shared_before = F.least(a["i"], b["i"]) if any_word else F.lit(0)
    may_match = (
        ((a["doc"] < b["doc"]) | ((a["doc"] == b["doc"]) & (a["n"] < b["n"])))
        & (shared_before + F.least(a["size"] - a["i"], b["size"] - b["i"]) >= least)
        & (_least_difference(a, b) <= a["size"] + b["size"] - 2 * least)
    )
    joined = earlier.alias("a").join(later.alias("b"), (F.col("a.word") == F.col("b.word")) & may_match)
    return joined.select(a["doc"].alias("doc_a"), a["n"].alias("n_a"), b["doc"].alias("doc"), b["n"].alias("n")).distinct()


def _verified(pairs: DataFrame, lines: DataFrame, threshold: float) -> DataFrame:
    """Places of the later lines of those pairs whose word sets match."""
    folder = new_folder(lines.sparkSession, "line-pairs")
    pairs.write.parquet(folder)
    pairs = lines.sparkSession.read.parquet(folder)
    wanted = pairs.select(F.explode(F.array(F.xxhash64("doc_a", "n_a"), F.xxhash64("doc", "n"))).alias("id"))
    found = _holding(lines, F.xxhash64("doc", "n"), wanted)[0].select("doc", "n", "line")
    both = pairs.join(found.select(F.col("doc").alias("doc_a"), F.col("n").alias("n_a"), F.col("line").alias("line_a")), ["doc_a", "n_a"]).join(found, ["doc", "n"])
    sets = F.struct(*[F.array_distinct(words(F.col(c))).alias(c) for c in ("line_a", "line")])
    sizes = let(sets, lambda s: F.struct(F.size(F.array_intersect(s["line_a"], s["line"])).alias("shared"), (F.size(s["line_a"]) + F.size(s["line"])).alias("all")))
    alike = let(sizes, lambda n: n["shared"] >= threshold * (n["all"] - n["shared"]) - 1e-9)
    return both.where(alike).select("doc", "n").distinct()


def _near_matches(documents: DataFrame, lines: DataFrame, copies: DataFrame, threshold: float) -> DataFrame:
    """Places of lines that match an earlier, different line; of equal lines only the first is looked at."""
    repeated, single = _holding(lines, F.col("id"), copies)
    firsts = repeated.groupBy("id").agg(F.min(F.struct("doc", "n", "line")).alias("first")).select("first.*")
    entries = _entries(single.select("doc", "n", "line").unionByName(firsts), _word_levels(documents), threshold)
    folder = new_folder(lines.sparkSession, "line-words")
    entries.write.option("compression", "zstd").parquet(folder)
    entries = lines.sparkSession.read.schema(entries.schema).parquet(folder)
    is_frequent = F.col("word") >= FREQUENT << WORD_BITS
    rare, frequent = entries.where(~is_frequent), entries.where(is_frequent)
    earliest = frequent.groupBy("word").agg(F.min(F.struct(*ENTRY)).alias("first")).select("word", "first.*")
    settled = _verified(_pairs(rare, rare, threshold).unionByName(_pairs(earliest, frequent, threshold, any_word=True)), lines, threshold).checkpoint()
    # Lines left over meet every earlier line that begins with the word.
    perhaps, others = _holding(frequent, F.xxhash64("doc", "n"), settled.select(F.xxhash64("doc", "n").alias("id")))
    left = others.unionByName(perhaps.join(settled, ["doc", "n"], "left_anti")).select("word", *ENTRY)
    return settled.unionByName(_verified(_pairs(frequent, left, threshold), lines, threshold))


def remove_repeated_lines(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` without the lines that match an earlier one, and how many went (``n_removed_lines``).

    Earlier means a smaller ``doc_id``, or the same one and a smaller line
    number; a line goes even if the line it matches goes too. Lines without a
    word stay. A null text stays null. A document whose lines all go keeps an
    empty text. Rows that share a ``doc_id`` have their lines in the same
    places, and lose the lines at every place where one of them does. A missing
    ``doc_id`` counts as the smallest long.
    """
    lines = _lines(documents)
    folder = new_folder(documents.sparkSession, "line-places")
    lines.select("doc", "n", "id").write.parquet(folder)
    places = documents.sparkSession.read.parquet(folder)
    copies = places.groupBy("id").agg(F.min(F.struct("doc", "n")).alias("first"), F.count("*").alias("copies")).where("copies > 1").select("id", "first")
    repeats = places.join(copies, "id").where(F.struct("doc", "n") > F.col("first")).select("doc", "n")
    gone = repeats.unionByName(_near_matches(documents, lines, copies, threshold))
    removed = gone.groupBy(F.col("doc").alias("_doc")).agg(F.collect_set("n").alias("_gone")).checkpoint()
    split = F.split(F.col("text"), "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("_gone"))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(let(split, lambda s: F.array_join(F.transform(kept, lambda i: F.get(s, i)), "\n")))
    others = [c for c in documents.columns if c != "n_removed_lines"]
    # Only documents that may lose lines are moved.
    shorter, whole = _holding(documents, F.xxhash64(_doc()), removed.select(F.xxhash64("_doc").alias("id")))
    joined = shorter.join(removed, _doc() == F.col("_doc"), "left")
    cut = joined.select(*[text.alias(c) if c == "text" else F.col(c) for c in others], F.coalesce(F.size("_gone"), F.lit(0)).alias("n_removed_lines"))
    return cut.unionByName(whole.select(*others, F.lit(0).alias("n_removed_lines")))
