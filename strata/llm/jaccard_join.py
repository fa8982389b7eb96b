"""Near-duplicate documents by a token-group matrix over their shingle sets.

Similar documents are first put into groups: a document joins the most typical
holder of the token that it shares with most others. The matrix holds the union
of each group's tokens: a token's row lists the groups that have it. A document can only link to a member of a group whose union overlaps
it enough, so it counts its tokens in the matrix and opens the groups that
reach the bound (Li et al., "LES3", 2021). By the prefix principle the rarest
tokens of both sides decide that, so only those are stored and joined.

Small opened groups are compared outright. In a large one every document is
first compared with the group's most typical one. Those that link to it are
connected already; only the rest are compared with the whole group, in blocks
of bounded size that are spread over the tasks.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import hashed_words, mix, shingle_set
from strata.operators.graph import connected_components
from strata.session import shared_dir

MAX_SLOTS = 1 << 24
SLOT_BLOCK = 1 << 16
CHUNK_TOKENS = 1 << 20
SHARE = 16  # one in so many of the tokens that are rare in their chunk is counted, for all of them
BLOCK = 256
MAX_BROADCAST = 1_000_000
MIN_HITS = 4
_U = np.uint64


def needed_overlap(n: int, percent: int) -> int:
    """Tokens that a set of ``n`` shares at least with any set it links to."""
    return -(-percent * n // 100)


def _token_counts(docs: DataFrame, words: int) -> DataFrame:
    """(token, n) of the tokens that occur more than about ``SHARE`` times in all documents.

    A token that is rare in a chunk of documents is passed on with a chance in
    proportion to its count, so the counts are right on average however many
    chunks it is spread over.
    """

    def chosen(batches):
        held, size = [], 0

        def close():
            tokens = np.sort(np.concatenate(held))
            first = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]])
            counts = np.diff(np.append(first, len(tokens)))
            tokens = tokens[first]
            often = counts >= SHARE
            passed = often | (mix(tokens ^ mix(tokens.sum())) % _U(SHARE) < counts.astype(np.uint64))
            return pa.RecordBatch.from_arrays([pa.array(tokens[passed].view(np.int64)), pa.array(
                np.where(often, counts, SHARE)[passed].astype(np.int64))], ["token", "n"])

        for batch in batches:
            for block in hashed_words(batch.column(0)):
                for _, row in block.rows():
                    held.append(shingle_set(row, words))
                    size += len(held[-1])
                if size > CHUNK_TOKENS:
                    yield close()
                    held, size = [], 0
        if size:
            yield close()

    return (docs.select("text").mapInArrow(chosen, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
            .where(F.col("n") > SHARE))


def _common_tokens(docs: DataFrame, words: int) -> np.ndarray:
    """Two rows of slots with the log2 of how often the most common token of each slot occurs.

    ``rarity`` looks a token up in both and takes the lower value. There are
    four slots per common token, ``MAX_SLOTS`` at most. The values only order
    tokens, so any error costs time, not links.
    """
    counts = _token_counts(docs, words).checkpoint()
    slots = min(MAX_SLOTS, max(SLOT_BLOCK, 1 << (4 * counts.count()).bit_length()))
    places = F.explode(F.array(F.col("token").bitwiseAND(slots - 1),
                               F.shiftrightunsigned("token", 24).bitwiseAND(slots - 1) + slots)).alias("slot")

    def fill(table: pa.Table) -> pa.Table:
        levels = np.zeros(SLOT_BLOCK, np.uint8)
        levels[table["slot"].to_numpy() % SLOT_BLOCK] = table["level"].to_numpy()
        return pa.table({"block": table["block"][:1], "levels": pa.array([levels.tobytes()], pa.binary())})

    blocks = (counts.select(places, F.log2("n").cast("int").alias("level")).groupBy("slot").agg(F.max("level").alias("level"))
              .withColumn("block", F.expr(f"slot div {SLOT_BLOCK}"))
              .groupBy("block").applyInArrow(fill, "block long, levels binary"))
    levels = np.zeros((2 * slots // SLOT_BLOCK, SLOT_BLOCK), np.uint8)
    for row in blocks.toLocalIterator():
        levels[row["block"]] = np.frombuffer(row["levels"], np.uint8)
    return levels.reshape(2, slots)


def rarity(levels: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """How common each token is, at most."""
    last = _U(levels.shape[1] - 1)
    return np.minimum(levels[0][(tokens & last).astype(np.int64)], levels[1][(tokens >> _U(24) & last).astype(np.int64)])


def _fingerprints(docs: DataFrame, words: int, percent: int, levels) -> DataFrame:
    """Per document: its set's size and identity, its rarest tokens, and how common its tokens are."""

    def describe(batches):
        for batch in batches:
            n, ids, tokens, common = [], [], [], []
            for block in hashed_words(batch.column(1)):
                for _, row in block.rows():
                    s = shingle_set(row, words)
                    n.append(len(s))
                    if not len(s):
                        for column, value in ((ids, b""), (tokens, []), (common, 0.0)):
                            column.append(value)
                        continue
                    other = mix(s)
                    ids.append(np.array([s.sum(), other.sum()]).tobytes())
                    level = rarity(levels.value, s)
                    need = needed_overlap(len(s), percent)
                    keep = len(s) - need + min(MIN_HITS, need)
                    order = np.lexsort([other, level])[:keep] if keep < len(s) else np.arange(len(s))
                    tokens.append(s[order].view(np.int64))
                    common.append(float(level.mean()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(tokens, pa.list_(pa.int64())), pa.array(common, pa.float64())],
                ["doc_id", "n_shingles", "set_id", "tokens", "common"])

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, set_id binary, tokens array<long>, common double")


def _opened_groups(sets: DataFrame, percent: int) -> DataFrame:
    """(key, doc_id, common) of each group's members and of the other documents that may link to them.

    Two sets that link share at least ``need`` of their stored tokens. The
    matrix also has the smallest and the largest set that brought a token into
    a group, since only sets of about the same size can link.
    """
    need = F.least(F.lit(MIN_HITS), F.ceil(F.col("n_shingles") * percent / 100)).alias("need")
    tokens = sets.select("doc_id", F.explode("tokens").alias("token"))
    repeated = tokens.groupBy("token").count().where("count > 1").select("token")
    live = tokens.join(repeated, "token").join(sets.select("doc_id", need, "common", "n_shingles"), "doc_id").checkpoint()
    centres = live.groupBy("token").agg(F.count("*").alias("n"), F.max_by(
        "doc_id", F.struct("common", "doc_id")).alias("centre"))
    able = (live.join(centres, "token").groupBy("doc_id").agg(
        F.count("*").alias("hits"), F.first("need").alias("need"), F.first("common").alias("common"), F.first("n_shingles").alias("n"),
        F.max_by("centre", F.struct("n", "token")).alias("home"),
        F.collect_list("token").alias("tokens")).where("hits >= need").checkpoint())  # a document has few rare tokens
    tokens = able.select("doc_id", "need", "common", "home", "n", F.explode("tokens").alias("token"))
    matrix = tokens.groupBy("token", F.col("home").alias("key")).agg(F.min("n").alias("least"), F.max("n").alias("most"))
    fits = (F.col("n") * percent <= F.col("most") * 100) & (F.col("least") * percent <= F.col("n") * 100)
    opened = (tokens.join(matrix, "token").where(fits & (F.col("key") != F.col("home"))).groupBy("key", "doc_id").agg(
        F.count("*").alias("hits"), F.first("need").alias("need"), F.first("common").alias("common"))
        .where("hits >= need"))
    return able.select(F.col("home").alias("key"), "doc_id", "common").unionByName(
        opened.select("key", "doc_id", "common"))


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted token sets reach the similarity."""
    if percent * max(len(a), len(b)) > 100 * min(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many tokens each set on the left shares with each on the right."""

    def entries(sets):
        return np.repeat(np.arange(len(sets)), [len(x) for x in sets]), np.concatenate(sets)

    (rows, a), (columns, b) = entries(left), entries(right)
    both = np.intersect1d(a, b)
    out = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, len(both), 4096):  # dense products over some thousand tokens at a time
        part = both[low:low + 4096]
        sides = []
        for owner, tokens, n in ((rows, a, len(left)), (columns, b, len(right))):
            at = np.minimum(np.searchsorted(part, tokens), len(part) - 1)
            hit = part[at] == tokens
            side = np.zeros((n, len(part)), np.float32)
            side[owner[hit], at[hit]] = 1
            sides.append(side)
        out += sides[0] @ sides[1].T
    return out


def _compare_block(percent: int):
    """Links between the left and the right documents, as few as connect what they connect.

    Without a column ``left`` all documents are compared with each other.
    """

    def compare(table: pa.Table) -> pa.Table:
        ids = np.array(table["doc_id"].to_pylist(), np.int64)
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in table["tokens"]]
        left = right = np.arange(len(ids))
        if "left" in table.column_names:
            on_left = np.array(table["left"].to_pylist(), bool)
            left, right = np.flatnonzero(on_left), np.flatnonzero(~on_left)
        pairs = []
        if len(left) and len(right):
            sizes = np.array([len(x) for x in sets], np.float64)
            shared = overlaps([sets[i] for i in left], [sets[i] for i in right]).astype(np.float64)
            union = sizes[left][:, None] + sizes[right] - shared
            root: dict[int, int] = {}

            def top(x):
                while (up := root.get(x, x)) != x:
                    x = up
                return x

            for i, j in np.argwhere(100 * shared >= percent * union).tolist():
                a, b = int(ids[left[i]]), int(ids[right[j]])
                if (ra := top(a)) != (rb := top(b)):
                    root[ra] = rb
                    pairs.append((a, b))
        return pa.table({c: pa.array([p[i] for p in pairs], pa.int64()) for i, c in enumerate("ab")})
    return compare


def _compare_with_centre(percent: int):
    def compare(batches):
        for batch in batches:
            near = [linked(*(np.frombuffer(x.as_py(), np.uint64) for x in pair), percent)
                    for pair in zip(batch.column(3), batch.column(4))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(near, pa.bool_())],
                                             ["key", "doc_id", "centre", "near"])
    return compare


def _with_tokens(docs: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """``members`` (key, doc_id) with each document's token set, computed where the documents are read."""

    def tokens(batches):
        for batch in batches:
            sets = [shingle_set(row, words).tobytes() for block in hashed_words(batch.column(2)) for _, row in block.rows()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sets, pa.binary())],
                                             ["key", "doc_id", "tokens"])

    if members.count() <= MAX_BROADCAST:
        members = F.broadcast(members)  # 16 bytes each; more of them are joined by a shuffle
    return docs.join(members, "doc_id").select("key", "doc_id", "text").mapInArrow(
        tokens, "key long, doc_id long, tokens binary")


def _links(members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Enough links (a, b) within the groups ``members`` to connect all documents that belong together."""
    small = members.where(F.col("size") <= BLOCK).select("key", "doc_id")
    found = [_with_tokens(docs, small, words).groupBy("key").applyInArrow(_compare_block(percent), "a long, b long")]
    large = members.where(F.col("size") > BLOCK)
    if not large.isEmpty():
        wanted = large.select(F.lit(0).cast("long").alias("key"), "doc_id").distinct()
        found += _links_of_large_groups(large, _with_tokens(docs, wanted, words).drop("key").checkpoint(), percent)
    return reduce(DataFrame.unionByName, found).where("a != b").checkpoint()


def _links_of_large_groups(members: DataFrame, sets: DataFrame, percent: int) -> list[DataFrame]:
    middle = sets.join(members.select(F.col("centre").alias("doc_id")).distinct(), "doc_id").select(
        F.col("doc_id").alias("centre"), F.col("tokens").alias("middle"))
    compared = (members.join(sets, "doc_id").join(middle, "centre").select("key", "doc_id", "centre", "tokens", "middle")
                .mapInArrow(_compare_with_centre(percent), "key long, doc_id long, centre long, near boolean")
                .checkpoint())
    rest = compared.where("not near").select("key").distinct()
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    spread = (compared.join(rest, "key").join(members.select("key", "size").distinct(), "key")
              .withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks).cast("int")).withColumn("n", blocks))
    others = F.explode(F.sequence(F.lit(0), F.col("n") - 1))
    left = spread.where("not near").select("key", "doc_id", F.col("block").alias("i"), others.alias("j"),
                                           F.lit(True).alias("left"))
    right = spread.select("key", "doc_id", others.alias("i"), F.col("block").alias("j"), F.lit(False).alias("left"))
    far = (left.unionByName(right).join(sets, "doc_id").groupBy("key", "i", "j")
           .applyInArrow(_compare_block(percent), "a long, b long"))
    return [compared.where("near").select(F.col("doc_id").alias("a"), F.col("centre").alias("b")), far]


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text).

    A document is the set of its distinct sequences of ``words`` words (all
    its words as one, if fewer). Two link when they share at least ``percent``
    of the tokens they have together; a component is what links connect, named
    by its smallest doc_id. Null texts and texts without words are components
    of their own. Rows that repeat a doc_id count as one document with several
    sets. Other columns are ignored.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    levels = spark.sparkContext.broadcast(_common_tokens(docs, words))  # 2 * MAX_SLOTS bytes at most
    prints = _fingerprints(docs, words, percent, levels).checkpoint()
    # Equal sets need no comparison: the smallest id stands for all of them.
    classes = prints.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), *[F.any_value(c).alias(c) for c in ("tokens", "common")])
    classes = classes.checkpoint()
    members = _opened_groups(classes, percent)
    groups = members.groupBy("key").agg(F.count("*").alias("size"), F.max_by(
        "doc_id", F.struct("common", "doc_id")).alias("centre")).where("size > 1")
    members = members.select("key", "doc_id").join(groups, "key").checkpoint()
    roots = connected_components(_links(members, docs, words, percent))
    named = classes.select("set_id", "n_shingles", "doc_id").join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "set_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
    return prints.select("doc_id", "set_id", "n_shingles").join(named, ["set_id", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, with all their columns, that have their component's smallest doc_id.

    Texts without words all stay. Of rows that repeat both doc_id and text, one stays.
    """
    others = near_duplicates(docs, words, percent).where("doc_id != component_id").select("doc_id")
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    repeated = docs.groupBy(F.col("doc_id").alias("id")).count().where("count > 1").select("id").checkpoint()
    if repeated.isEmpty():
        return kept
    again = F.col("doc_id").eqNullSafe(F.col("id"))
    return kept.join(repeated, again, "left_anti").unionByName(
        kept.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"]))


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate components of all documents by three-word shingles that agree to nine tenths."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=3, percent=90)
