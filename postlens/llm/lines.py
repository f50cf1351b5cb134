"""Removal of lines that recur across documents, found with a log-template tree.

As in log parsing, a line goes down a tree by its number of tokens and by tokens at fixed
places, and in the leaf it is compared with the template, the leaf's first line. Tokens with
digits are variable fields. Other tokens may vary, too: one branch of the tree looks at both
ends of a line only, four more leave out a quarter of it each, so a name is found wherever it
stands. Lines alike in enough documents are dropped but for the first one.

Long lines are also compared as they are: a second document that holds the same one is
enough. Short ones have no variable fields and must recur more often, as people also write
them independently. A document that copies another goes whole, short lines included.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.common import saved
from postlens.sources.tables import read_table

#: Characters of a long line; a passage of more than fifty words has at least as many.
LONG = 100
#: Lines of few tokens and fewer characters than this are short, and recur if this many documents hold them.
SHORT, SHORT_DOCUMENTS = 25, 10
#: Templates of a leaf; if lines are unlike all of them, the leaf's lines are compared by the pieces they share.
TEMPLATES = 8
#: Stands for all lines of a text where the place of a line is expected.
WHOLE = -1


def line_keys(lines: DataFrame, depth: int, min_documents: int) -> DataFrame:
    """The ``keys`` of the leaves that ``lines(document, place, line)`` come to, and a ``sketch`` to compare them there.

    Each key comes with the number of documents from which on its lines recur. The sketch
    has a byte for each of the eight pieces that a line is cut into, and ``finer`` two more bytes for each.
    """
    blanks = F.col("line").contains("\t") | F.col("line").contains("\r")
    line = F.when(blanks, F.translate("line", "\t\r", "  ")).otherwise(F.col("line"))
    lines = lines.select("document", "place", F.trim(F.lower(line)).alias("clean"))
    # Few lines hold digits, and masking tokens takes far longer than looking for one.
    masked = F.when(F.col("clean").rlike("[0-9]"), F.regexp_replace("clean", "(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", "0")).otherwise(F.col("clean"))
    lines = lines.where(F.col("clean").rlike(r"[a-z0-9]|[\p{L}\p{N}]")).select(
        "*", F.char_length("clean").alias("size"), F.split(masked, " ").alias("tokens")
    )
    n = F.size("tokens")
    cuts = [F.ceil(n * k / 8).cast("int") for k in range(9)]
    pieces = [F.xxhash64(F.slice("tokens", start + 1, stop - start)).alias(f"piece{k}") for k, (start, stop) in enumerate(zip(cuts[:-1], cuts[1:]))]
    ends = F.xxhash64(n, F.slice("tokens", 1, depth), F.slice("tokens", -depth, depth))
    fields = F.size(F.array_remove("tokens", "0"))
    lines = lines.select("document", "place", "clean", "size", n.alias("n"), (n - fields).alias("fields"), ends.alias("ends"), *pieces)
    n, fields = F.col("n"), F.col("fields")
    least = F.when(F.col("size") >= LONG, 2).when((n <= depth) & (F.col("size") < SHORT), SHORT_DOCUMENTS).otherwise(min_documents)
    told, mostly_equal = 2 * fields <= n, 3 * (F.ceil(n / 4) + fields) <= n
    quarters = [[F.col(f"piece{k}") for k in range(8) if k // 2 != left_out] for left_out in range(4)]
    keys = [
        (F.xxhash64("clean"), least),
        (F.when(told & (n > depth), F.col("ends")), F.lit(min_documents)),
        *((F.when(mostly_equal, F.xxhash64(n, F.lit(k), *others)), F.lit(min_documents)) for k, others in enumerate(quarters)),
    ]
    sketches = [
        reduce(Column.bitwiseOR, (F.shiftleft(F.shiftright(f"piece{k}", 8 * byte).bitwiseAND(255), 8 * k) for k in range(8)))
        for byte in range(3)
    ]
    keys = F.array(*(F.struct(key.alias("key"), documents.alias("least")) for key, documents in keys))
    return lines.select("document", "place", sketches[0].alias("sketch"), F.array(*sketches[1:]).alias("finer"), keys.alias("keys"))


def alike(a: Column, b: Column) -> Column:
    """Whether at least half of the pieces of two lines are equal, by their sketches."""
    differing = a.bitwiseXOR(b)
    return sum(F.when(differing.bitwiseAND(F.shiftleft(F.lit(255).cast("long"), 8 * k)) == 0, 1).otherwise(0) for k in range(8)) >= 4


def _matched(keys: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The lines of ``keys`` that are like a template of their leaf, with it as ``first`` and a ``key`` of its own.

    Also all lines of the leaves that hold some unlike all templates, or None if there are no such leaves.
    """
    found, every = [], None
    for number in range(TEMPLATES):
        templates = (
            keys.groupBy("key", "least").agg(F.min(F.struct("document", "place", "sketch")).alias("first"), F.max("document").alias("last"))
            .where("first.document != last").drop("last")
        )
        compared = keys.join(templates, ["key", "least"]).withColumn("like", alike(F.col("sketch"), F.col("first.sketch")))
        compared = saved(compared, "compared-lines")
        found.append(compared.where("like").select("document", "place", F.xxhash64("key", F.lit(number)).alias("key"), "least", "first"))
        keys = compared.where("not like").select("document", "place", "sketch", "key", "least")
        every = compared.select(*keys.columns) if every is None else every
        if keys.isEmpty():
            return reduce(DataFrame.union, found), None
    return reduce(DataFrame.union, found), every.join(keys.select("key", "least").distinct(), ["key", "least"], "left_semi")


def _with_common_pieces(lines: DataFrame) -> DataFrame:
    """``lines`` of leaves with ``common``, the pieces that some other line of the leaf has, too, as a mask of the sketch.

    Near copies of a line differ from it in pieces of their own. No other line can be like them
    by these, so they are taken out of the ``sketch``, and most near copies become equal. With fewer than
    four common pieces, a line is like its own copies only; it keeps its sketch and ``common`` is 0.
    """
    leaf, sketches = ["key", "least"], [F.col("sketch"), F.col("finer")[0], F.col("finer")[1]]
    pieces = F.array(*(F.struct(*(F.shiftright(x, 8 * k).bitwiseAND(255) for x in sketches)) for k in range(8)))
    held = lines.select(*leaf, "sketch", "finer").distinct().select(*leaf, "sketch", "finer", F.posexplode(pieces).alias("number", "piece"))
    own = held.groupBy(*leaf, "number", "piece").agg(F.count("*").alias("n"), F.min("sketch").alias("sketch"), F.min("finer").alias("finer")).where("n = 1")
    own = own.groupBy(*leaf, "sketch", "finer").agg(F.bit_or(F.expr("shiftleft(255L, 8 * number)")).alias("own"))
    common = F.bitwise_not(F.coalesce("own", F.lit(0).cast("long")))
    lines = lines.join(own, [*leaf, "sketch", "finer"], "left").withColumn("common", F.when(F.bit_count(common) >= 32, common).otherwise(0))
    return lines.withColumn("sketch", F.when(F.col("common") == 0, F.col("sketch")).otherwise(F.col("sketch").bitwiseAND(F.col("common")))).drop("own", "finer")


def _dropped_by_pieces(lines: DataFrame, most: int) -> DataFrame:
    """``document`` and ``place`` of the lines to drop when each line is compared with all others of its leaf.

    Lines of a leaf with equal sketches are of one kind and compared once, however many there
    are. Only pieces in ``common`` are compared, or all if there is no such column. Kinds that are alike agree in some four of their eight pieces, so they meet in the
    group of these four. Each kind learns from its groups what they hold, so the work grows
    with the kinds and not with their pairs. A line recurs if the groups of its kind hold
    ``least`` documents between them; for that, ``most`` documents of a kind or group are
    enough to know, as no ``least`` is higher. Then all lines like it are dropped but for the first one.
    """
    halves = [sum(255 << 8 * k for k in four) for four in combinations(range(8), 4)]
    masks = F.array(*(F.lit(half - (1 << 64) if half >> 63 else half).cast("long") for half in halves))
    lines = lines if "common" in lines.columns else lines.withColumn("common", F.lit(-1).cast("long"))
    kind, group, line = ["key", "least", "sketch", "common"], Window.partitionBy("group"), F.struct("document", "place")

    def grouped(kinds: DataFrame) -> DataFrame:
        shared = F.xxhash64("key", "least", "mask", F.col("sketch").bitwiseAND(F.col("mask")))
        compared = F.filter(masks, lambda mask: mask.bitwiseAND(F.col("common")) == mask)
        compared = F.when(F.col("common") == 0, F.array(F.lit(-1).cast("long"))).otherwise(compared)
        return kinds.select("*", F.explode(compared).alias("mask")).withColumn("group", shared).drop("mask")

    order = F.row_number().over(Window.partitionBy(*kind).orderBy("document"))
    held = lines.groupBy(*kind, "document").agg(F.min("place").alias("place")).withColumn("order", order).where(F.col("order") <= most)
    held = grouped(saved(held, "line-kinds")).withColumn("rank", F.dense_rank().over(group.orderBy("document")))
    few = F.collect_set(F.when(F.col("rank") <= most, F.struct("document"))).over(group)
    met = held.select(*kind, "order", F.min(line).over(group).alias("first"), few.alias("documents")).where("order = 1")
    documents = F.size(F.array_distinct(F.flatten(F.collect_list("documents"))))
    recurring = met.groupBy(*kind).agg(F.min("first").alias("first"), documents.alias("n")).select(*kind, F.expr("if(n >= least, first, null)").alias("first"))
    reached = grouped(recurring).select(*kind, F.min("first").over(group).alias("first")).groupBy(*kind).agg(F.min("first").alias("first"))
    return lines.join(reached, kind).where(F.col("first") < line).select("document", "place").distinct()


def free_name(columns: list[str], name: str) -> str:
    """``name``, with underscores behind it if ``columns`` has it already."""
    return free_name(columns, name + "_") if name in columns else name


def drop_recurring_lines(docs: DataFrame, min_documents: int = 3, depth: int = 3) -> DataFrame:
    """``docs(doc_id, text)`` without the lines that recur in other documents.

    A line of ``LONG`` characters or more recurs if a second document holds it, too, and
    any line if ``min_documents`` or more hold lines like it: with as many tokens, at
    least half of them equal, and other words only between the first and last ``depth``
    tokens or, if two thirds of all tokens are equal anyway, within one quarter of the line.
    The first such line, in order of ``doc_id`` and place, stays,
    so nothing is lost altogether. Lines of up to ``depth`` tokens and those that are
    mostly numbers are compared as they are; of the former, those of fewer than ``SHORT``
    characters must stand in ``SHORT_DOCUMENTS``. Lines without letters and digits always stay. Of
    equal texts of several lines, all but the first lose every line. Returns every
    row of ``docs`` once, with the new ``text``, ``n_lines`` and ``n_dropped``. All other
    columns stay as they are; where one is called like an added column, that one gets an
    underscore behind its name. A null text stays null and has no lines. Null is an id like any other, and rows with the same id
    are documents of their own unless their texts are equal, too.
    """
    columns = docs.columns
    added = [free_name(columns, name) for name in ("n_lines", "n_dropped")]
    rest_of_row = F.struct(*(F.col(f"`{name}`") for name in columns if name != "text"))
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), rest_of_row.alias("row"))
    # Rows are told apart by id and text; joins match a struct that holds null, but not null itself.
    docs = docs.select("text", "row", F.struct("doc_id", F.xxhash64("text").alias("content")).alias("document"))
    lines = docs.select("document", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    whole = docs.where(F.contains("text", F.lit("\n"))).select(
        "document", F.lit(WHOLE).alias("place"), F.lit(0).cast("long").alias("sketch"), F.array(*[F.lit(0).cast("long")] * 2).alias("finer"),
        F.array(F.struct(F.col("document.content").alias("key"), F.lit(2).alias("least"))).alias("keys"),
    )
    compared = saved(line_keys(lines, depth, min_documents).union(whole), "line-keys")
    keys = compared.select("document", "place", "sketch", F.inline("keys")).where("key is not null")
    similar, unlike = _matched(keys)
    recurring = similar.select("key", "least", "document").distinct().groupBy("key", "least").count().where("count >= least")
    dropped = (
        similar.where("document != first.document or place != first.place")
        .join(recurring, ["key", "least"], "left_semi").select("document", "place")
    )
    if unlike is not None:
        unlike = saved(unlike.distinct(), "unlike-lines").join(compared.select("document", "place", "finer"), ["document", "place"])
        unlike = saved(_with_common_pieces(unlike), "common-pieces")
        dropped = dropped.union(_dropped_by_pieces(unlike, max(min_documents, SHORT_DOCUMENTS)))
    dropped = dropped.groupBy("document").agg(F.collect_set("place").alias("places"))
    all_lines = F.split("text", "\n")
    copied = F.array_contains("places", WHOLE)
    rest = F.array_join(F.filter(all_lines, lambda line, place: ~F.array_contains("places", place)), "\n")
    n_lines = F.coalesce(F.when(F.col("text").isNotNull(), F.size(all_lines)), F.lit(0)).cast("long")
    text = F.when(F.col("places").isNull(), F.col("text")).when(copied, "").otherwise(rest).alias("text")
    return docs.join(dropped, "document", "left").select(
        *(text if name == "text" else F.col("row")[name].alias(name) for name in columns),
        n_lines.alias(added[0]),
        F.when(F.col("places").isNull(), 0).when(copied, n_lines).otherwise(F.size("places")).cast("long").alias(added[1]),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without recurring lines."""
    return drop_recurring_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
