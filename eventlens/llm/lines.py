"""Removing lines that a corpus repeats, word for word or nearly so.

Lines are normalised, and equal ones are counted as one. Similar lines share most of
their words in the same order, so each line is posted under pairs of words that stand next to
each other or have one between them. The longest pairs are taken, as short words stand next
to each other everywhere. Lines of few words, and those of scripts that put no spaces between words, are
posted under pieces of their letters too. Lines that share a posting are compared by
edits. Of every connected group one occurrence stays. Everything here is a Spark
expression or join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components
from eventlens.llm.tables import row_key, stored

KEYS = 16  # pairs of words, and pieces of letters, under which a line is posted
FEW_WORDS = 6  # under which a line has pieces of PIECE letters too: one changed word can touch all its pairs
PIECE = 8
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF]"  # Thai to Khmer, Japanese, Chinese
UNSPACED_PIECE = 4
PART = 500  # lines of a posting that one task compares with all others of it
LONG_LINE = 200  # characters from which edited words are counted instead of edited characters


def _normalised(text: Column) -> Column:
    """Lower-cased letters of a text, with one space for all else between them but line ends."""
    return F.regexp_replace(F.lower(text), r"[^a-z\n\p{L}]+", " ")


def _code(word: Column) -> Column:
    """A number below 0 for a word, smaller the longer it is. The sum of two stands for the pair and fits a long."""
    size = F.least(F.octet_length(word), F.lit(31)).cast("long")
    return -F.shiftleft(size, 57).bitwiseOR(F.shiftrightunsigned(F.xxhash64(word), 7))


def _pieces(letters: Column, n: int) -> Column:
    """Hashes of ``n`` neighbouring letters."""
    shifted = [F.slice(letters, F.lit(i + 1), F.size(letters)) for i in range(n)]
    return F.transform(F.arrays_zip(*shifted), lambda piece: F.xxhash64(piece))


def _keys(line: Column, codes: Column) -> Column:
    """What a line shares with similar ones: its longest pairs of near words, and pieces if words are few."""
    near = [F.slice(codes, F.lit(i), F.size(codes)) for i in (2, 3)]
    pairs = F.concat(*(F.zip_with(codes, other, lambda a, b: F.coalesce(a + b, F.lit(0).cast("long"))) for other in near))
    letters = F.split(line, "")
    unspaced = (F.octet_length(line) > F.length(line)) & line.rlike(UNSPACED)  # the first part spares most lines the search
    pieces = F.when(unspaced, _pieces(letters, UNSPACED_PIECE)).when(F.size(codes) < FEW_WORDS, _pieces(letters, PIECE))
    # Last words have no neighbour and give 0, which sorts behind all pairs.
    longest, pieces = (F.slice(F.sort_array(F.array_distinct(found)), 1, KEYS) for found in (pairs, pieces))
    return F.concat(F.array_remove(longest, F.lit(0).cast("long")), F.coalesce(pieces, F.array().cast("array<long>")))


def _as_letters(line: Column) -> Column:
    """A line with one of 255 letters for each word."""
    return F.array_join(F.transform(F.split(line, " "), lambda w: F.char(F.pmod(F.xxhash64(w), F.lit(255)) + 1)), "")


def _short(line: Column) -> Column:
    """If a line is compared letter by letter."""
    return (F.length(line) <= LONG_LINE) | ((F.octet_length(line) > F.length(line)) & line.rlike(UNSPACED))


def _most_edits(a: Column, b: Column, similarity: float) -> Column:
    """How many edits two similar lines of these sizes can have."""
    return F.floor((1 - similarity) * F.greatest(a, b) + 1e-9).cast("int")


def _sizes_allow(similarity: float) -> Column:
    """If two lines can be alike by their sizes alone: each edit changes a size by one at most."""

    def near(a: str, b: str) -> Column:
        return F.abs(F.col(a) - F.col(b)) <= _most_edits(F.col(a), F.col(b), similarity)

    return F.coalesce(near("letters_a", "letters_b"), near("words_a", "words_b"))  # long lines have no number of letters


def _alike(similarity: float) -> Column:
    """If two lines are close enough by edits.

    The distance takes a time that grows with the square of the length, so pairs with a
    long line have no text here and are compared word by word.
    """

    def edited(a: str, b: str) -> Column:
        most = _most_edits(F.length(a), F.length(b), similarity)
        return F.call_function("levenshtein", F.col(a), F.col(b), most) >= 0  # -1 for more than that

    short = F.col("line_a").isNotNull() & F.col("line_b").isNotNull()
    return F.when(short, edited("line_a", "line_b")).otherwise(edited("words_a", "words_b"))


def remove_repeated_lines(docs: DataFrame, similarity: float = 0.8, least_bytes: int = 20) -> DataFrame:
    """Keep one occurrence of every group of equal or similar lines in the corpus.

    Lines are compared in lower case with all but letters taken as one space. Those
    of fewer than ``least_bytes`` bytes as written are left alone (seven Chinese characters have more).
    If fewer bytes are left without digits and signs, only exact copies count as equal.
    Two lines are similar if at most a share of 1 - ``similarity`` of the characters is
    edited; a pair with edits in nearly all of its words can be missed. The occurrence with the
    smallest doc_id and line number stays. Returns the columns of ``docs`` with what is
    left of text, and n_lines and n_removed (which replace columns of those names); a
    null text stays null and has no lines. Rows that repeat a doc_id are documents of
    their own unless they repeat the text too: those count as one.
    """
    texts = docs.select("doc_id", "text", row_key("doc_id", "text").alias("key"))
    both = F.arrays_zip(F.split(_normalised(F.col("text")), "\n").alias("line"), F.split("text", "\n").alias("written"))
    split = texts.select("doc_id", "key", F.posexplode(both).alias("at", "x"))
    lettered = F.octet_length("line") >= least_bytes
    lines = stored(
        split.select("doc_id", "key", "at", F.trim("x.line").alias("line"), F.btrim("x.written", F.lit(" \t\r")).alias("written"))
        .where(F.octet_length("written") >= least_bytes)
        .withColumn("codes", F.transform(F.split("line", " "), _code))
        .select(
            "doc_id", "key", "at",
            F.xxhash64(F.when(lettered, F.col("line")).otherwise(F.col("written"))).alias("hash"),
            F.when(lettered, _keys(F.col("line"), F.col("codes"))).alias("keys"),
            F.when(_short(F.col("line")), F.length("line")).alias("letters"), F.size("codes").alias("words"),
        ),
        "lines",
    )
    place = F.struct("doc_id", "key", "at")
    equal = stored(
        lines.groupBy("hash").agg(
            F.min(place).alias("place"), F.count("*").alias("n"), F.min("letters").alias("letters"), F.min("words").alias("words")
        ),
        "distinct-lines",
    )
    posts = lines.select("hash", F.explode("keys").alias("post"))
    post = Window.partitionBy("post")
    members = posts.withColumns({"hub": F.min("hash").over(post), "last": F.max("hash").over(post)})
    posted = stored(members.where("hub <> last").drop("last").distinct(), "shared-posts")

    def fetched(named: DataFrame) -> DataFrame:
        """The lines with these hashes, from their first occurrences, as they are compared."""
        wanted = named.join(equal, "hash").groupBy("place.key").agg(F.collect_list(F.struct("hash", "place.at")).alias("wanted"))
        found = (
            texts.join(wanted, "key")
            .dropDuplicates(["key"])
            .select("wanted", F.split("text", "\n").alias("every"))
            .select(F.explode(F.transform("wanted", lambda x: F.struct(x.hash.alias("hash"), F.get("every", x.at).alias("line")))).alias("x"))
            .select("x.hash", F.trim(_normalised(F.col("x.line"))).alias("line"))
            .select(
                "hash",
                F.when(_short(F.col("line")), F.col("line")).alias("line"),
                _as_letters(F.col("line")).alias("words"),
            )
        )
        return stored(found, "met-texts")

    # All lines of a posting are first compared with one of them.
    pairs = posted.where("hash <> hub").select(F.col("hash").alias("a"), F.col("hub").alias("b")).distinct()
    for end in ("a", "b"):
        pairs = pairs.join(equal.select(F.col("hash").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in ("letters", "words"))), end)
    pairs = stored(pairs.where(_sizes_allow(similarity)).select("a", "b"), "met-lines")
    found = fetched(pairs.select(F.col("a").alias("hash")).union(pairs.select("b")).distinct())
    for end in ("a", "b"):
        pairs = pairs.join(found.toDF(end, f"line_{end}", f"words_{end}"), end)
    first = stored(pairs.where(_alike(similarity)).select("a", "b"), "similar-lines")

    # Those still in different groups are then compared with each other where they meet, so that no unlike pair is moved or stored.
    members = posted.where("hash <> hub").join(connected_components(first), F.col("hash") == F.col("node"), "left")
    members = members.select("post", "hash", F.coalesce("component", "hash").alias("group"))
    apart = members.groupBy("post").agg(F.min("group").alias("least"), F.max("group").alias("most"), F.count("*").alias("n"))
    apart = apart.where("least <> most").select("post", F.ceil(F.col("n") / PART).alias("parts"))
    members = stored(members.join(apart, "post"), "posts-apart")
    members = members.join(fetched(members.select("hash").distinct()), "hash")
    ends = {
        "a": members.withColumn("part", F.pmod("hash", "parts")),
        "b": members.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))),
    }
    a, b = (
        df.select("post", "part", F.col("hash").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in ("group", "line", "words")))
        for end, df in ends.items()
    )
    met = a.join(b, ["post", "part"]).where((F.col("a") < F.col("b")) & (F.col("group_a") != F.col("group_b")))
    second = stored(met.where(_alike(similarity)).select("a", "b").distinct(), "similar-lines")
    groups = connected_components(first.union(second))

    grouped = equal.join(groups, F.col("hash") == F.col("node"), "left").withColumn("group", F.coalesce("component", "hash"))
    first = grouped.groupBy("group").agg(F.min("place").alias("kept"), F.sum("n").alias("n")).where("n > 1")
    repeated = grouped.select("hash", "group").join(first, "group")
    gone = (
        lines.select("hash", "doc_id", "key", "at").join(repeated, "hash")
        .where(~place.eqNullSafe(F.col("kept")))
        .groupBy("key").agg(F.collect_set("at").alias("gone"))
    )
    every = F.col("every")
    left = F.array_except(F.sequence(F.lit(0), F.size(every) - 1), F.col("gone"))
    rest = [c for c in docs.columns if c not in ("text", "n_lines", "n_removed")]
    whole = docs.select(row_key("doc_id", "text").alias("key"), "text", F.struct(*rest).alias("rest"))
    return whole.join(gone, "key", "left").withColumn("every", F.split("text", "\n")).select(
        "rest.*",
        F.coalesce(F.size(every), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"),
        F.when(F.col("gone").isNull(), F.col("text"))
        .otherwise(F.array_join(F.transform(left, lambda i: F.get(every, i)), "\n")).alias("text"),
    )
