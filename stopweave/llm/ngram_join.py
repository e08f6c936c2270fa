"""Documents whose word shingles overlap by a Jaccard similarity of 0.8 or more, by a prefix-tree join.

Shingles get one global order, by how many different sets hold them. A set can
only be similar to another if it shares nearly all of its shingles with some set,
so those that don't are done early. The others fall into groups that share a
shingle among their rarest (their prefix). Within a group, sets are stored as
paths of a tree in global order, most frequent shingles first: similar sets then
share the top of their paths, and a probe walks down counting its overlap once
for all of them. It leaves a subtree as soon as the shingles that remain can't
lift the overlap high enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopweave.llm.components import connected_components
from stopweave.llm.packed import BITS, deal, from_bytes, partitions_for, to_bytes
from stopweave.llm.skew import join_busy
from stopweave.llm.words import chunks, shingle_sets
from stopweave.session import checkpoint_root

#: Words in a shingle.
SHINGLE = 5
#: Sets link when 100 * shared >= PERCENT * united.
PERCENT = 80
#: Text bytes whose shingles fill one hash partition; a task needs about 25 times as much memory for its share of them.
PART_BYTES = 16_000_000
#: Sets in one tree. Larger groups are joined tree by tree, with nothing left out.
TREE_SETS = 1024


def _set_key(grams: np.ndarray) -> int:
    """Identifies a set; equal sets are joined once."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(grams.tobytes())).astype(np.int64))


def set_of(text: Column) -> Column:
    """``n_shingles`` and ``set_key`` of a text; the key is null for a text without words."""

    @F.arrow_udf("struct<n_shingles: long, set_key: long>")
    def describe(texts: pa.Array) -> pa.Array:
        values, counts, keys = texts.to_pylist(), [], []
        for start, stop in chunks(values):
            grams, sizes = shingle_sets(values[start:stop], SHINGLE)
            at = 0
            for n in sizes.tolist():
                keys.append(_set_key(grams[at : at + n]) if n else None)
                counts.append(n)
                at += n
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(keys, pa.int64())], ["n_shingles", "set_key"])

    return describe(text)


def _packed_sets(docs: DataFrame, text_col: str, parts: int) -> DataFrame:
    """Per chunk of documents and hash partition: the sets there and their shingles, packed."""

    def pack(batches):
        for batch in batches:
            values = batch.column(0).to_pylist()
            for start, stop in chunks(values):
                grams, sizes = shingle_sets(values[start:stop], SHINGLE)
                begins = np.concatenate([[0], np.cumsum(sizes)])
                keys = np.array([_set_key(grams[a:b]) for a, b in zip(begins, begins[1:])], np.int64)
                owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
                order, at, rest = deal(grams, parts)
                owner = owner[order]
                rows = []
                for part in range(parts):
                    own = owner[at[part] : at[part + 1]]
                    if len(own):
                        first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
                        runs = np.diff(np.append(first, len(own))).astype(np.int32)
                        who = own[first]
                        rows.append((part, keys[who].tobytes(), sizes[who].astype(np.int32).tobytes(), runs.tobytes(), to_bytes(rest[at[part] : at[part + 1]])))
                if rows:
                    columns = zip(*rows)
                    kinds = (pa.int32(), *[pa.binary()] * 4)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(columns, kinds)], names=["part", "keys", "sizes", "runs", "grams"]
                    )

    return docs.select(text_col).mapInArrow(pack, "part int, keys binary, sizes binary, runs binary, grams binary")


def _shared(table: pa.Table, homes: int) -> pa.Table:
    """Of one hash partition: the shingles that two or more different sets hold, packed for each home block of sets."""
    part = table.column("part")[0].as_py()
    join = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    keys, sizes, runs = join("keys", np.int64), join("sizes", np.int32), join("runs", np.int32)
    grams = from_bytes(b"".join(table.column("grams").to_pylist()))
    unique, first = np.unique(keys, return_index=True)
    kept = np.zeros(len(keys), bool)
    kept[first] = True
    grams = grams[np.repeat(kept, runs)]
    # Sets go in order of their home blocks, so that each block's part is one stretch.
    home = (keys[kept].view(np.uint64) % np.uint64(homes)).astype(np.int32)
    owner = np.repeat(np.arange(len(home), dtype=np.int32), runs[kept])
    order = np.argsort(grams, kind="stable")
    values = grams[order]
    begins = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, np.int64)
    counts = np.diff(np.append(begins, len(values)))
    often = np.empty(len(grams), np.int32)
    often[order] = np.repeat(counts, counts)
    del values, order
    use = np.flatnonzero(often > 1)
    use = use[np.argsort(home[owner[use]], kind="stable")]
    owner, grams, often = owner[use], grams[use], often[use]
    cuts = np.searchsorted(home[owner], np.arange(homes + 1))
    rows = []
    for block, (start, stop) in enumerate(zip(cuts.tolist(), cuts[1:].tolist())):
        if start < stop:
            who, at = np.unique(owner[start:stop], return_index=True)
            n = np.diff(np.append(at, stop - start)).astype(np.int32)
            mine = keys[kept][who], sizes[kept][who], n, often[start:stop]
            rows.append((block, part, *(x.tobytes() for x in mine), to_bytes(grams[start:stop])))
    kinds = (pa.int32(), pa.int32(), *[pa.binary()] * 5)
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["home", "part", "keys", "sizes", "runs", "often", "grams"])


def needed(n: np.ndarray) -> np.ndarray:
    """The least overlap of sets of ``n`` shingles with any similar set."""
    return -(-PERCENT * n // 100)


def _paths(table: pa.Table) -> pa.Table:
    """Of one home block: the sets that share enough shingles to be similar to any other.

    ``path`` has a set's shared shingles, most frequent first, ``often`` their
    frequencies, and ``prefix`` those among its rarest that any similar set must
    meet. Shingles that no other set holds come first in a prefix and can't meet anything.
    """
    join = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    keys, sizes, runs, often = join("keys", np.int64), join("sizes", np.int32), join("runs", np.int32), join("often", np.int32)
    lengths = np.array([len(x) * 8 // BITS for x in table.column("grams").to_pylist()])
    tokens = from_bytes(b"".join(table.column("grams").to_pylist())).astype(np.int64)
    tokens |= np.repeat(table.column("part").to_numpy().astype(np.int64), lengths) << BITS
    unique, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
    owner, n = np.repeat(inverse, runs), sizes[first]
    shared = np.bincount(owner, minlength=len(unique))
    enough = 100 * shared >= PERCENT * n
    use = np.flatnonzero(enough[owner])
    use = use[np.lexsort((tokens[use], -often[use], owner[use]))]
    unique, n, shared = unique[enough], n[enough], shared[enough]
    ends = np.cumsum(shared)
    # The prefix of a set is its path without the first shingles, one fewer than it must share.
    skipped = needed(n.astype(np.int64)) - 1
    in_prefix = np.arange(len(use)) - np.repeat(ends - shared, shared) >= np.repeat(skipped, shared)
    lists = lambda values, sizes: pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values))
    path = tokens[use]
    return pa.table(
        {
            "set_key": pa.array(unique),
            "n": pa.array(n),
            "path": lists(path, shared),
            "often": lists(often[use], shared),
            "prefix": lists(path[in_prefix], shared - skipped),
        }
    )


class SetTree:
    """Sets as paths from a common root; each node is a run of shingles that all sets below it share."""

    def __init__(self, paths: list[np.ndarray], sizes: np.ndarray):
        order = sorted(range(len(paths)), key=lambda i: paths[i].astype(">i4").tobytes())
        parent, first, last, depth, least, most = [-1], [0], [0], [0], [0], [0]
        runs: list[np.ndarray] = []
        self.node_of = np.zeros(len(paths), np.int64)
        stack, previous, filled = [0], np.empty(0, np.int32), 0
        for i in order:
            path = paths[i]
            short = min(len(previous), len(path))
            differ = np.flatnonzero(previous[:short] != path[:short])
            common = int(differ[0]) if len(differ) else short
            child = None
            while depth[stack[-1]] > common:
                child = stack.pop()
            if depth[stack[-1]] < common:  # split the run of the node that both share
                top = stack[-1]
                cut = common - depth[top]
                parent.append(top)
                first.append(first[child])
                last.append(first[child] + cut)
                depth.append(common)
                least.append(least[child])
                most.append(most[child])
                first[child] += cut
                parent[child] = len(parent) - 1
                stack.append(len(parent) - 1)
            if common < len(path):
                runs.append(path[common:])
                parent.append(stack[-1])
                first.append(filled)
                filled += len(path) - common
                last.append(filled)
                depth.append(len(path))
                least.append(int(sizes[i]))
                most.append(int(sizes[i]))
                stack.append(len(parent) - 1)
            self.node_of[i] = stack[-1]
            previous = path
        self.tokens = np.concatenate([np.empty(0, np.int32), *runs]).astype(np.int32)
        self.first, self.last, self.depth = (np.array(x, np.int64) for x in (first, last, depth))
        parents = np.array(parent, np.int64)
        # Size and path length bounds of all sets below each node, from the leaves up.
        self.least, self.most = np.full(len(parent), np.iinfo(np.int64).max), self.depth.copy()
        np.minimum.at(self.least, self.node_of, sizes)
        children: list[list[int]] = [[] for _ in parent]
        for node, up in enumerate(parent):
            if up >= 0:
                children[up].append(node)
        top_down = [0]
        for node in top_down:
            top_down.extend(children[node])
        for node in reversed(top_down[1:]):
            up = parents[node]
            self.least[up] = min(self.least[up], self.least[node])
            self.most[up] = max(self.most[up], self.most[node])
        self.n_children = np.array([len(c) for c in children], np.int64)
        self.children = np.array([c for own in children for c in own], np.int64)
        self.child_at = np.concatenate([[0], np.cumsum(self.n_children)[:-1]])

    @staticmethod
    def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        ends = np.cumsum(lengths)
        return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)

    def overlaps(self, held: np.ndarray, n_path: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Nodes that a probe reaches, and how many of its shingles are on the way there.

        ``held`` marks the probe's shingles, ``n_path`` counts them, and ``size``
        is its whole set's. A subtree is left when even all remaining shingles
        could not make the overlap of its smallest set large enough.
        """
        nodes, seen = np.zeros(1, np.int64), np.zeros(1, np.int64)
        reached, counts = [nodes], [seen]
        while len(nodes):
            n = self.n_children[nodes]
            seen = np.repeat(seen, n)
            nodes = self.children[self._ranges(self.child_at[nodes], n)]
            if not len(nodes):
                break
            lengths = self.last[nodes] - self.first[nodes]
            marks = held[self.tokens[self._ranges(self.first[nodes], lengths)]]
            seen = seen + np.add.reduceat(marks, np.cumsum(lengths) - lengths, dtype=np.int64)
            best = np.minimum(seen + self.most[nodes] - self.depth[nodes], n_path)
            alive = (100 + PERCENT) * best >= PERCENT * (size + self.least[nodes])
            nodes, seen = nodes[alive], seen[alive]
            reached.append(nodes)
            counts.append(seen)
        return np.concatenate(reached), np.concatenate(counts)


def join_sets(paths: list[np.ndarray], often: list[np.ndarray], sizes: np.ndarray, in_tree: np.ndarray, probing: np.ndarray) -> list[tuple[int, int]]:
    """All similar pairs (probe, set in the tree) among sets given by positions; a set never meets itself."""
    flat, counts = np.concatenate(paths), np.concatenate(often)
    values, first, inverse = np.unique(flat, return_index=True, return_inverse=True)
    rank = np.empty(len(values), np.int32)
    rank[np.lexsort((values, -counts[first]))] = np.arange(len(values), dtype=np.int32)
    ends = np.cumsum([len(p) for p in paths])
    local = np.split(rank[inverse], ends[:-1])
    tree = SetTree([local[i] for i in in_tree], sizes[in_tree])
    held, overlap, pairs = np.zeros(len(values), np.int8), np.zeros(len(tree.depth), np.int64), []
    for i in probing.tolist():
        held[local[i]] = 1
        nodes, seen = tree.overlaps(held, len(local[i]), int(sizes[i]))
        overlap[nodes] = seen
        shared = overlap[tree.node_of]
        similar = 100 * shared >= PERCENT * (sizes[in_tree] + sizes[i] - shared)
        pairs.extend((i, j) for j in in_tree[similar].tolist() if j != i)
        overlap[nodes] = 0
        held[local[i]] = 0
    return pairs


def _link_groups(table: pa.Table) -> pa.Table:
    """Links within some groups of sets: each set's number of linked documents, and one linked set that leads on to the rest."""
    rows = table.to_pandas()
    out: list[tuple[int, int, int]] = []
    for (_, left, right), group in rows.groupby(["group", "left", "right"], sort=False):
        if len(group) < 2:
            continue
        keys, copies, block = group["set_key"].to_numpy(), group["copies"].to_numpy(), group["block"].to_numpy()
        every = np.arange(len(group))
        in_tree, probing = (every, every) if left == right else (every[block == left], every[block == right])
        if not len(in_tree) or not len(probing):
            continue
        root, links = list(range(len(group))), np.zeros(len(group), np.int64)

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        for i, j in join_sets(list(group["path"]), list(group["often"]), group["n"].to_numpy(), in_tree, probing):
            links[i] += copies[j]
            if left != right:
                links[j] += copies[i]
            a, b = find(i), find(j)
            root[max(a, b)] = min(a, b)
        out.extend((int(keys[i]), int(keys[find(i)]), int(links[i])) for i in every if links[i])
    a, b, n = zip(*out) if out else ((), (), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "n_links": pa.array(n, pa.int64())})


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_shingles``, ``n_links`` (documents similar to it) and ``component_id``.

    ``component_id`` is the smallest id that links lead to, the document's own
    included. Texts without words link with nothing. Equal sets are joined once
    and count as that many links. Rows with the same id and text stay separate
    rows. No pair that meets the threshold is lost, however many sets look alike.
    """
    checkpoint_root(docs.sparkSession)
    members = docs.select(F.col(id_col), set_of(F.col(text_col)).alias("s")).select(id_col, "s.*").checkpoint()
    classes = members.where("set_key is not null").groupBy("set_key").agg(F.count("*").alias("copies"), F.min(id_col).alias("least_id"))

    parts = partitions_for(docs, text_col, PART_BYTES)
    shared = _packed_sets(docs, text_col, parts).groupBy("part").applyInArrow(
        lambda table: _shared(table, parts), "home int, part int, keys binary, sizes binary, runs binary, often binary, grams binary"
    )
    sets = shared.groupBy("home").applyInArrow(_paths, "set_key long, n int, path array<long>, often array<int>, prefix array<long>").checkpoint()
    prefixes = sets.select("set_key", F.explode("prefix").alias("token"))
    hubs = prefixes.groupBy("token").agg(F.min("set_key").alias("b"), F.max("set_key").alias("other")).where("b <> other")
    meeting = prefixes.join(hubs, "token").select(F.col("set_key").alias("a"), "b").distinct()
    groups = connected_components(meeting).withColumnsRenamed({"node": "set_key", "component": "group"})

    trees = groups.groupBy("group").agg(F.ceil(F.count("*") / TREE_SETS).cast("int").alias("trees"))
    # A set meets its own tree and every other tree of its group, each pair of trees in one place.
    other = F.explode(F.sequence(F.lit(0), F.col("trees") - 1))
    placed = (
        sets.drop("prefix")
        .join(groups.join(trees, "group"), "set_key")
        .join(classes.select("set_key", "copies"), "set_key")
        .withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("trees")).cast("int"))
        .withColumn("other", other)
        .withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")})
        .withColumn("task", F.when(F.col("trees") > 1, F.xxhash64("group", "left", "right")).otherwise(F.pmod(F.xxhash64("group"), F.lit(64 * parts))))
        .drop("trees", "other")
    )
    links = placed.groupBy("task").applyInArrow(_link_groups, "a long, b long, n_links long").checkpoint()
    joined = connected_components(links.select("a", "b"))
    counted = links.groupBy(F.col("a").alias("set_key")).agg(F.sum("n_links").alias("n_links"))
    ids = joined.join(classes, F.col("node") == F.col("set_key")).groupBy("component").agg(F.min("least_id").alias("component_id"))
    linked = joined.join(ids, "component").select(F.col("node").alias("set_key"), "component_id")
    described = (
        classes.join(linked, "set_key", "left")
        .join(counted, "set_key", "left")
        .select(
            "set_key",
            "copies",
            F.coalesce("component_id", "least_id").alias("component_id"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return join_busy(members, described, "set_key", F.col("copies")).select(
        id_col, "n_shingles", F.coalesce("component_id", id_col).alias("component_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )
