"""The trie of conversation prefixes, built by truncation peeling.

Shared prefixes show how much prompt processing a cache can save, and which
conversations are branches of the same one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import md5

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.llm.workspace import Workspace

ROOT = b""
#: Neighbouring parts whose open nodes are joined in one task.
FAN_IN = 64

NODE_COLUMNS = (
    "node binary, parent binary, depth long, size long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "part long, first_path boolean, last_path boolean, carried boolean"
)


class Node:
    """What is known of a prefix so far: the members, children and sums below it that were merged into it."""

    __slots__ = ("key", "parent", "depth", "size", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "above", "carried")

    def __init__(self, key: bytes, parent: bytes | None, depth: int, size: int):
        self.key, self.parent, self.depth, self.size = key, parent, depth, size
        self.conv_id = None
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.above: Node | None = None
        self.carried = False  # stayed open after a batch in which children of it were finished

    def add(self, conv_id: int | None, n_convs: int, n_children: int, n_leaves: int, saved: int) -> None:
        if self.conv_id is None or conv_id is not None and conv_id < self.conv_id:
            self.conv_id = conv_id
        self.n_convs += n_convs
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved += saved


Levels = dict[int, dict[bytes, Node]]


def peel(levels: Levels, paths: dict[bytes, tuple[bytes | None, int, int]], open_keys: set[bytes]) -> list[Node]:
    """Finish every node but the open ones, from the deepest level up, and take it out of ``levels``.

    A finished node loses its last turn and merges into its parent, next to the
    conversations that end there. ``paths`` has the parent, depth and last turn's
    size of nodes that nothing has reached yet. Open nodes may still gain members.
    """
    done = []
    for depth in range(max(levels, default=-1), -1, -1):
        level = levels.get(depth, {})
        for key in [k for k in level if k not in open_keys]:
            node = level.pop(key)
            if not node.n_children:
                node.n_leaves = 1
            node.saved += (node.n_convs - 1) * node.size
            done.append(node)
            if node.parent is not None:
                upper = levels[depth - 1]
                if node.parent not in upper:
                    upper[node.parent] = Node(node.parent, *paths[node.parent])
                node.above = upper[node.parent]
                node.above.add(node.conv_id, node.n_convs, 1, node.n_leaves, node.saved)
    for level in levels.values():
        for node in level.values():
            node.carried = True
    return done


def _rows(nodes: Iterable[Node], part: int, first: set[bytes], last: set[bytes]) -> pd.DataFrame:
    rows = []
    for n in nodes:
        # A parent that is still open may yet get a smaller conversation.
        above = n.above.conv_id if n.above and not n.above.carried else None
        place = (n.key, n.parent, n.depth, n.size, n.conv_id, above)
        sums = (n.n_convs, n.n_children, n.n_leaves, n.saved)
        rows.append((*place, *sums, part, n.key in first, n.key in last, n.carried))
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in NODE_COLUMNS.split(", ")])
    return frame.astype({"conv_id": "Int64", "parent_conv_id": "Int64"})


def _peel_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of one part of the sorted conversations.

    In this order every node's members are neighbours, so after each batch only
    the prefixes of its last conversation, and those of the part's first one,
    can go on.
    """
    levels: Levels = defaultdict(dict)
    paths: dict[bytes, tuple[bytes | None, int, int]] = {ROOT: (None, 0, 0)}
    first: set[bytes] | None = None
    last: list[bytes] = []
    part = 0
    for batch in batches:
        for part, conv_id, digests, sizes in batch[["part", "conv_id", "digests", "sizes"]].itertuples(index=False):
            last = [ROOT]
            for depth, (digest, size) in enumerate(zip(digests, sizes), 1):
                key = md5(last[-1] + digest).digest()
                paths[key] = (last[-1], depth, int(size))
                last.append(key)
            if first is None:
                first = set(last)
            level = levels[len(last) - 1]
            if last[-1] not in level:
                level[last[-1]] = Node(last[-1], *paths[last[-1]])
            level[last[-1]].add(int(conv_id), 1, 0, 0, 0)
        if first is not None:
            still_open = first | set(last)
            yield _rows(peel(levels, paths, still_open), int(part), set(), set())
            paths = {key: paths[key] for key in still_open}
    if first is not None:
        # Every open node goes on, also one that only has open children so far.
        for key in first | set(last):
            if key not in levels[paths[key][1]]:
                levels[paths[key][1]][key] = Node(key, *paths[key])
        yield _rows((n for level in levels.values() for n in level.values()), int(part), first, set(last))


def _join_parts(rows: pd.DataFrame) -> pd.DataFrame:
    """Join the open nodes of neighbouring parts; those at the outer ends of the group stay open."""
    levels: Levels = defaultdict(dict)
    paths = {}
    for r in rows.itertuples(index=False):
        paths[r.node] = (r.parent, int(r.depth), int(r.size))
        level = levels[int(r.depth)]
        if r.node not in level:
            level[r.node] = Node(r.node, *paths[r.node])
        conv_id = None if pd.isna(r.conv_id) else int(r.conv_id)
        level[r.node].add(conv_id, int(r.n_convs), int(r.n_children), int(r.n_leaves), int(r.saved_tokens))
    group = int(rows["part"].iloc[0]) // FAN_IN
    ends = rows["part"].min(), rows["part"].max()
    whole = bool(rows["whole"].iloc[0])
    first = set() if whole else set(rows["node"][rows["first_path"] & (rows["part"] == ends[0])])
    last = set() if whole else set(rows["node"][rows["last_path"] & (rows["part"] == ends[1])])
    done = peel(levels, paths, first | last)
    return _rows([*done, *(n for level in levels.values() for n in level.values())], group, first, last)


def turn_digests(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``(conv_id, digests, sizes, node)``: each conversation's turns in order, and the node that it ends at."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    said = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.struct("turn", digest.alias("digest"), F.length(text).alias("size")).alias("said")
    )
    if ids is not None:
        silent = ids.where(F.col("conv_id").isNotNull()).select("conv_id", F.lit(None).cast(said.schema["said"].dataType).alias("said"))
        said = said.unionByName(silent)
    whole = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    chain = F.aggregate("said.digest", F.lit(ROOT), lambda key, d: F.unhex(F.md5(F.concat(key, d))))
    return whole.select(
        "conv_id", F.col("said.digest").alias("digests"), F.col("said.size").alias("sizes"), chain.alias("node")
    )


def prefix_trie(digested: DataFrame) -> DataFrame:
    """One row per distinct prefix of the conversations that ``turn_digests`` prepared.

    ``node`` and ``parent`` identify a prefix and the one without its last turn;
    the root is empty. ``conv_id`` is the smallest member (a conversation that
    starts with the prefix) and ``parent_conv_id`` the parent's. Further columns
    are ``depth``, ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless
    prefixes below, itself included) and ``saved_tokens``: characters that a
    prefix cache saves, each node's last turn once for every member but one.

    Conversations are sorted by their turns. Each task peels a run of neighbours:
    it descends from the greatest depth, merges conversations that end there with
    the nodes that survived from below, strips the last turn and regroups. Only the
    prefixes at the ends of a run are shared with other tasks; they are joined
    ``FAN_IN`` runs at a time. A task holds one batch and one conversation's path
    (about 100 bytes a turn), however many conversations share a prefix.

    Null roles and texts count as empty. Turns with the same number come in the
    order of their digests, those without a number first. Repeated rows are turns
    of their own. Rows without a ``conv_id`` are left out, and other columns
    ignored. No conversations give no nodes.
    """
    spark = digested.sparkSession
    with Workspace(spark, "prefix-trie") as work:
        paths = work.stage(digested.select("conv_id", "digests", "sizes"))
        runs = paths.repartitionByRange("digests", "conv_id").sortWithinPartitions("digests", "conv_id")
        runs = runs.select(F.spark_partition_id().cast("long").alias("part"), "conv_id", "digests", "sizes")
        nodes = work.stage(runs.mapInPandas(_peel_sorted, NODE_COLUMNS))
        is_open = F.col("first_path") | F.col("last_path")
        finished, joined = nodes.where(~is_open), []
        left, parts = nodes.where(is_open), (nodes.agg(F.max("part")).first()[0] or 0) + 1
        while parts:
            whole = parts <= FAN_IN
            groups = left.withColumn("whole", F.lit(whole)).groupBy(F.expr(f"part div {FAN_IN}"))
            nodes = work.stage(groups.applyInPandas(_join_parts, NODE_COLUMNS))
            joined.append(nodes.where(~is_open))
            left, parts = nodes.where(is_open), 0 if whole else -(-parts // FAN_IN)
        every = finished
        for more in joined:
            every = every.unionByName(more.withColumn("carried", F.lit(True)))
        # Only nodes at the ends of batches and runs were open when children of theirs were finished.
        above = every.where("carried").select(F.col("node").alias("parent"), F.col("conv_id").alias("carried_parent"))
        parent_conv_id = F.coalesce("parent_conv_id", "carried_parent").alias("parent_conv_id")
        sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
        trie = every.join(above, "parent", "left").select("node", "parent", "depth", "conv_id", parent_conv_id, *sums)
        return trie.checkpoint()
