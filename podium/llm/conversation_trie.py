"""The prefix trie of a set of conversations: which openings they share, and how much text that repeats.

A turn becomes an id of fixed width, a conversation the bytes of its turns'
ids in order. Distinct conversations are sorted across the cluster, and each
task adds its share to adaptive radix trees of bounded size. A tree gives a
row for each depth where a whole turn ends. Neighbouring trees share only the
openings on the border between them; what they both counted there is taken
off again, and grouped sums join the parts of a node.

Turns without a number come first, turns with the same number follow the
order of their ids. A null role or text counts as empty, and turns without a
conversation are left out. A conversation without turns ends at the root. An
empty table gives no nodes. Only turn ids are gathered for a conversation, 20
bytes each; its texts never are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.common import map_batches, saved, text_or_empty
from podium.llm.radix_tree import RadixTree, shared_length

# 16 bytes of hash and 4 with the number of words, both of them big-endian.
TURN_BYTES = 20
HASH_BYTES = 16
# Key bytes of one tree.
TREE_BYTES = 2**22
# Neighbouring conversation ids that are joined to one row before the sort, as many as 2 to this power.
ID_BITS = 8

NODE = (
    "node binary, parent binary, depth int, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string"
)
NAMES = [column.split()[0] for column in NODE.split(", ")]
BORDER = "first binary, last binary"


def _steps(opening: bytes, parent: bytes | None, keys: bytes) -> Iterator[tuple[bytes, bytes | None, int]]:
    """``opening`` and what follows it turn by turn: node id, its parent's, and words of the last turn."""
    for at in range(0, len(keys) - TURN_BYTES + 1, TURN_BYTES):
        turn = keys[at : at + TURN_BYTES]
        parent, opening = opening, hashlib.blake2b(opening + turn, digest_size=HASH_BYTES).digest()
        yield opening, parent, int.from_bytes(turn[HASH_BYTES:])


def _nodes(tree: RadixTree) -> Iterator[tuple]:
    """A row in the order of ``NODE`` for each turn-aligned depth of ``tree``."""
    # Downwards: ids of the openings that end within each tree node, and the bytes of a turn that ends further down.
    visits, waiting = [], [(tree.root, -1, b"", b"", 0)]
    while waiting:
        node, up, opening, begun, depth = waiting.pop()
        keys = begun + node.span
        ends = list(_steps(opening, None, keys)) if up >= 0 else [(b"", None, 0)]
        if ends:
            opening, begun = ends[-1][0], keys[len(keys) // TURN_BYTES * TURN_BYTES :]
        else:
            begun = keys
        depth += len(ends)
        if node.children:
            waiting += [(child, len(visits), opening, begun, depth) for child in node.children.nodes]
        visits.append((node, up, ends, depth))

    # Upwards: smallest id, members, openings one turn further on, leaves and saved words of everything below.
    below = [[None, 0, 0, 0, 0] for _ in visits]
    for at in range(len(visits) - 1, -1, -1):
        node, up, ends, depth = visits[at]
        low, members, children, leaves, saved_words = below[at]
        digest = None
        if node.value:
            own_low, own_members, digest = node.value
            low, members = own_low if low is None else min(low, own_low), members + own_members
        for back, (opening, parent, words) in enumerate(reversed(ends)):
            leaves = leaves or 1
            saved_words += (members - 1) * words
            yield opening, parent, depth - back - 1, low, members, children, leaves, saved_words, digest
            children, digest = 1, None
        if up >= 0 and low is not None:
            over = below[up]
            over[0] = low if over[0] is None else min(over[0], low)
            for i, part in enumerate((members, children, leaves, saved_words), 1):
                over[i] += part


def _counted_twice(last: bytes, first: bytes) -> Iterator[tuple]:
    """Rows that take off what two trees both count, the last key of one and the first of the next being given."""
    shared = shared_length(last, first) // TURN_BYTES
    openings = [(b"", None, 0), *_steps(b"", None, first[: shared * TURN_BYTES])]
    # The last key's end looked like a leaf if only the next tree continues it.
    leaves = -1 if len(last) == shared * TURN_BYTES else 0
    words = 0
    for depth in range(shared, -1, -1):
        opening, parent, own = openings[depth]
        words += own
        yield opening, parent, depth, None, 0, -1 if depth < shared else 0, leaves, words, None


def _batch(rows: list[tuple], borders: list[tuple] | None = None) -> pa.RecordBatch:
    """``rows`` as Arrow; with ``borders``, followed by rows that hold only these."""
    types = [pa.binary(), pa.binary(), pa.int32(), *[pa.int64()] * 5, pa.string()]
    names = NAMES
    if borders is not None:
        rows = [(*row, None, None) for row in rows] + [(None,) * len(NAMES) + border for border in borders]
        types, names = [*types, pa.binary(), pa.binary()], [*NAMES, "first", "last"]
    columns = zip(*rows, strict=True) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _conversations(batches) -> Iterator[tuple[bytes, tuple[int, int, str]]]:
    """Each distinct key of sorted rows with its smallest conversation, their number and the digest of their ids."""
    key, low, members, digest = None, None, 0, None
    for batch in batches:
        for path, first, n, ids in zip(*(batch[c].to_pylist() for c in ("path", "low", "n", "ids")), strict=True):
            if path != key:
                if key is not None:
                    yield key, (low, members, digest.hexdigest())
                key, low, members, digest = path, first, n, hashlib.sha256(ids.encode())
            else:
                members += n
                digest.update(b"," + ids.encode())
    if key is not None:
        yield key, (low, members, digest.hexdigest())


def _trees(batches, tree_bytes: int = TREE_BYTES):
    """Nodes of the trees over one task's sorted rows, then the first and last key of the task."""
    tree, size, first, last = RadixTree(), 0, None, None
    for key, value in _conversations(batches):
        if size > tree_bytes:
            yield _batch([*_nodes(tree), *_counted_twice(last, key)], [])
            tree, size = RadixTree(), 0
        first = key if first is None else first
        tree.insert(key, value)
        last, size = key, size + len(key) + TURN_BYTES
    if last is not None:
        yield _batch(list(_nodes(tree)), [(first, last)])


def _borders(batches):
    for batch in batches:
        for last, first in zip(batch["before"].to_pylist(), batch["first"].to_pylist(), strict=True):
            yield _batch(list(_counted_twice(last, first)))


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Rows of up to 2 ** ``ID_BITS`` conversations with the same turns: their key, smallest id, number and joined ids."""
    role, text = text_or_empty("role"), text_or_empty()
    words = F.lpad(F.hex(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))), 2 * (TURN_BYTES - HASH_BYTES), "0")
    known = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    turn = F.struct("turn", F.concat(F.substring(known, 1, 2 * HASH_BYTES), words).alias("id"))
    ids = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    keys = F.unhex(F.array_join(F.sort_array(F.collect_list("turn"))["id"], ""))
    whole = ids.filter("conv_id is not null").groupBy("conv_id").agg(keys.alias("path"))
    return whole.groupBy("path", F.shiftright("conv_id", ID_BITS).alias("block")).agg(
        F.min("conv_id").alias("low"),
        F.count("*").alias("n"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )


def conversation_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct opening of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` (``conv_id``) adds those without turns. A node stands for the first ``depth`` turns of its
    ``n_convs`` members, of which ``conv_id`` is the smallest; ``parent_conv_id`` is that of the opening one turn
    shorter. ``n_leaves`` counts openings below it, or itself, that no conversation continues. ``saved_tokens`` are the
    words that need not be processed again, there and below, if each opening is processed once. ``ends_sha256`` is the
    digest of the members that end there, as sorted ids with commas.
    """
    paths = _paths(turns, conversations).repartitionByRange("path").sortWithinPartitions("path", "block")
    parts = saved(map_batches(paths, _trees, f"{NODE}, {BORDER}"), "trees")
    # One row for each task of the sort.
    borders = parts.filter("first is not null").select("first", F.lag("last").over(Window.orderBy("first")).alias("before"))
    twice = map_batches(borders.filter("before is not null"), _borders, NODE)
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = saved(
        parts.filter("node is not null").select(*NAMES).unionByName(twice).groupBy("node", "parent", "depth")
        .agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256")),
        "nodes",
    )
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
