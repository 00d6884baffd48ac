"""Exact similarity of texts that share index keys, without listing the pairs of a group."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.text import mix, ragged
from fleetspark.session import materialize

#: Set elements that one task compares at once, over all texts of a family.
ELEMENTS_AT_ONCE = 1_200_000
#: Sets of small families that are compared in one go, each with those of its own family.
SETS_AT_ONCE = 600
#: Bytes of text after which fewer sets than that are compared in one go; a family's cell always stays whole.
TEXT_AT_ONCE = 6 << 20
#: Common elements of pairs of sets that are listed before they are summed up.
COMMON_AT_ONCE = 2_000_000
#: Sets that share an element from which on a family counts as large.
MANY = 50
#: Counters in a sketch of a set, and sketches that one task compares with each other.
COUNTERS, SKETCHES_AT_ONCE = 256, 4000
#: Bits of the filter that spares rows without a family the shuffle; 8 MB whatever the input.
FILTER_BITS = 26


def families(keys: DataFrame) -> DataFrame:
    """Gather nodes that share a key under the smallest node with that key: ``hub``, ``node``.

    ``keys`` has ``key`` and ``node``. Two nodes with a common key are in the family of that
    key's hub, so comparing each family within itself misses no pair. Texts that share many keys
    mostly share their hub too, so a family is written once and not once a key. A family whose
    nodes are all in that of a smaller hub is left out, as their pairs are compared there.
    """
    first = F.min("node").over(Window.partitionBy("key"))
    members = keys.select("node", first.alias("hub")).filter("node > hub").select("hub", "node").distinct()
    members = materialize(members)
    members = materialize(members.unionByName(members.select("hub", F.col("hub").alias("node")).distinct()))
    smaller = members.filter("node > hub").groupBy(F.col("node").alias("hub")).agg(F.min("hub").alias("smaller"))
    there = members.select(F.col("hub").alias("smaller"), "node", F.lit(1).alias("there"))
    nested = members.join(smaller, "hub").join(there, ["smaller", "node"], "left")
    nested = nested.groupBy("hub").agg(F.count("*").alias("n"), F.count("there").alias("there")).filter("n = there")
    return members.join(nested, "hub", "left_anti")


def member_filter(nodes: DataFrame) -> Callable:
    """A UDF that is true for every value of the column ``node``, and for few others.

    It sets one bit of ``2 ** FILTER_BITS`` per node, so it has the same size for any input.
    """
    place = F.shiftrightunsigned(F.xxhash64("node"), 64 - FILTER_BITS)
    rows = nodes.select(place.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    bits = np.zeros((1 << FILTER_BITS) // 8 + 4096, np.uint8)
    for bucket, held in rows.collect():
        own = np.frombuffer(bytes(held), np.uint8)
        at = (bucket - 1) * 4096 if bucket else 0
        bits[at : at + len(own)] |= own
    shared = nodes.sparkSession.sparkContext.broadcast(bits.tobytes())

    @F.arrow_udf("boolean")
    def member(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        held = np.frombuffer(shared.value, np.uint8)
        for places in batches:
            at = places.to_numpy(zero_copy_only=False).astype(np.int64) - 1
            at = np.where(at < 0, 0, at)
            yield pa.array((held[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)

    return lambda column: member(F.shiftrightunsigned(F.xxhash64(column), 64 - FILTER_BITS))


def common_counts(element: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ``n`` sets as ``first * n + second``, and how many elements both have.

    ``element`` is sorted and ``owner`` has the set of each. Common elements are summed up in
    portions, since sets of many elements in families of dozens have far more of them than elements.
    """
    few = n <= 2 * SETS_AT_ONCE
    pairs, common = np.zeros(0, np.int64), np.zeros(n * n if few else 0, np.int64)
    codes, listed, at, lag = [], 0, np.arange(len(element)), 0
    while len(at):
        lag += 1
        at = at[: np.searchsorted(at, len(element) - lag)]
        at = at[element[at] == element[at + lag]]
        for first in range(0, len(at), COMMON_AT_ONCE):
            own = at[first : first + COMMON_AT_ONCE]
            codes.append(owner[own] * n + owner[own + lag])
            listed += len(own)
            if listed >= COMMON_AT_ONCE:
                pairs, common = summed(pairs, common, np.concatenate(codes), few)
                codes, listed = [], 0
    if codes:
        pairs, common = summed(pairs, common, np.concatenate(codes), few)
    if few:
        pairs = np.flatnonzero(common)
        common = common[pairs]
    return pairs, common


def summed(pairs: np.ndarray, common: np.ndarray, found: np.ndarray, few: bool) -> tuple[np.ndarray, np.ndarray]:
    """Add one to the count of a pair for each time it is ``found``; with ``few`` sets each pair has its place."""
    if few:
        common += np.bincount(found, minlength=len(common))
        return pairs, common
    found, times = np.unique(found, return_counts=True)
    pairs, place = np.unique(np.concatenate([pairs, found]), return_inverse=True)
    return pairs, np.bincount(place, np.concatenate([common, times])).astype(np.int64)


def linked_within(sets: list[np.ndarray], family: np.ndarray, least: Fraction) -> np.ndarray:
    """Links like those of ``linked``, between sets of the same family; all of them in small families."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    element = mix(np.concatenate(sets) ^ mix(family.astype(np.uint64))[owner])  # no family shares any with another
    order = np.argsort(element, kind="stable")
    element, owner = element[order], owner[order]
    starts = np.flatnonzero(np.concatenate([[True], element[1:] != element[:-1]]))
    large = np.unique(family[owner[starts[np.diff(np.append(starts, len(element))) >= MANY]]])
    if len(large):
        small = ~np.isin(family, large)[owner]
        element, owner = element[small], owner[small]
        del small
    del order, starts  # large families need the room
    out = []
    for name in large.tolist():
        own = np.flatnonzero(family == name)
        out.append(own[linked([sets[k] for k in own.tolist()], least)])
    pairs, common = common_counts(element, owner, len(sets))
    a, b = np.divmod(pairs, len(sets))
    near = least.denominator * common >= least.numerator * (sizes[a] + sizes[b] - common)
    return np.concatenate([*out, np.stack([a[near], b[near]], 1)])


def linked(sets: list[np.ndarray], least: Fraction) -> np.ndarray:
    """Links that join all sets which are connected by a Jaccard similarity of ``least`` or more.

    Each set counts its common elements with all others at once, through lists of the sets that
    hold an element. Of the links found, those within a component so far are left out; now and
    then the largest component gets lists without itself, as its sets need no more of each other.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n, dtype=np.int32), sizes)
    element = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    order = np.argsort(element, kind="stable").astype(np.int32)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    group, left, out = np.arange(n), n, []

    def listed(kept: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = order[kept[owner[order]]]
        counts = np.bincount(element[own], minlength=len(order))
        return owner[own], np.cumsum(counts) - counts, counts

    everyone = listed(np.ones(n, bool))
    inside, outside = np.zeros(n, bool), everyone
    for i in range(n):
        if left == 1:
            break
        if i & (i - 1) == 0 and i > 15:
            inside = group == np.bincount(group).argmax()
            outside = listed(~inside)
        lists, starts, held = outside if inside[i] else everyone
        own = element[bounds[i] : bounds[i + 1]]
        counts = held[own]
        at = ragged(starts[own], counts)
        if not len(at):
            continue
        common = np.bincount(lists[at], minlength=n)
        near = least.denominator * common >= least.numerator * (sizes + sizes[i] - common)
        for j in np.flatnonzero(near & (group != group[i])).tolist():
            if group[j] != group[i]:
                out.append((i, j))
                group[group == group[j]] = group[i]
                left -= 1
    return np.array(out, np.int64).reshape(-1, 2)


def sketch(elements: np.ndarray) -> bytes:
    """How many elements of a set of hashes fall to each of ``COUNTERS`` places, up to 255."""
    places = (elements >> np.uint64(20)) % np.uint64(COUNTERS)
    return np.bincount(places.astype(np.int64), minlength=COUNTERS).clip(max=255).astype(np.uint8).tobytes()


def cells(members: DataFrame, slices: Column) -> DataFrame:
    """Add ``cell`` to the members: each pair of a family's slices is a cell that both are in."""
    counts = members.groupBy("hub").agg(F.ceil(slices).cast("int").alias("slices"))
    own = F.pmod(F.xxhash64("node"), F.col("slices"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda k: F.struct(F.least(own, k.cast("long")).alias("low"), F.greatest(own, k.cast("long")).alias("high")))
    return members.join(counts, "hub").withColumn("cell", F.explode(pairs)).drop("slices")


def sifted(members: DataFrame, least: Fraction) -> DataFrame:
    """The members that may be similar to another of their family, by their ``sketch``.

    Two sets differ in as many elements at least as their counters do in sum, so no similar
    pair is lost, while most that share a key by chance go before any text is moved.
    """

    def sift(table: pa.Table) -> pa.Table:
        held = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, COUNTERS).astype(np.int16)
        sizes, kept = table["size"].to_numpy().astype(np.int64), np.zeros(table.num_rows, bool)
        for i in range(len(held)):
            near = np.abs(held - held[i]).sum(1) * (least.denominator + least.numerator) <= (sizes + sizes[i]) * (least.denominator - least.numerator)
            near[i] = False
            kept[i] = near.any()
        return table.select(["hub", "node", "size"]).filter(pa.array(kept))

    dealt = cells(members, F.count("*") / SKETCHES_AT_ONCE).repartition("hub", "cell")  # or a family's cells share a task
    return dealt.groupBy("hub", "cell").applyInArrow(sift, "hub long, node long, size int").distinct()


def links(members: DataFrame, texts: Callable[[Callable], DataFrame], to_sets: Callable[[pa.Array], list[np.ndarray]], least: Fraction) -> DataFrame:
    """Pairs ``a``, ``b`` of nodes that connect all texts as similar as ``least``.

    ``members`` is what ``families`` returns with the ``size`` of each node's set; ``texts`` is given a filter of the members' nodes
    and returns ``node`` and ``text`` of these at least. A family with more elements than one
    task should hold is cut into slices, and each pair of slices is compared in a task of its
    own, so nothing is left out however large it is.
    """
    dealt = cells(members, F.sum("size") / ELEMENTS_AT_ONCE).select("hub", "node", "cell")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for family, nodes, found in whole_groups(batches, SETS_AT_ONCE):
            sets = to_sets(found)
            pairs = nodes[linked(sets, least) if family[0] == family[-1] else linked_within(sets, family, least)]
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    rows = dealt.join(texts(member_filter(members)), "node").select("hub", "cell", "node", "text")
    return rows.repartition("hub", "cell").sortWithinPartitions("hub", "cell").mapInArrow(compare, "a long, b long")


def whole_groups(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Rows sorted by ``hub`` and ``cell`` in runs of whole groups with ``least`` rows or more, or fewer long texts.

    Gives each row's group number, its ``node`` and its ``text``.
    """
    held: pa.Table | None = None

    def groups(table: pa.Table) -> np.ndarray:
        hub, cell = table["hub"].to_numpy(), table["cell"].combine_chunks()
        low, high = cell.field("low").to_numpy(), cell.field("high").to_numpy()
        new = (hub[1:] != hub[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
        return np.concatenate([[0], np.cumsum(new)])

    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        lengths = pc.fill_null(pc.binary_length(held["text"]), 0).to_numpy().astype(np.int64)
        before = np.concatenate([[0], np.cumsum(np.maximum(1, lengths * least // TEXT_AT_ONCE))])
        if before[-1] < least:
            continue
        number = groups(held)
        starts = np.flatnonzero(np.diff(number, prepend=-1))
        first = 0
        while (k := int(np.searchsorted(before[starts], before[first] + least))) < len(starts):
            own = held.slice(first, starts[k] - first)
            yield number[first : starts[k]], own["node"].to_numpy(), own["text"].combine_chunks()
            first = int(starts[k])
        held = held.slice(first)
    if held is not None and held.num_rows:
        yield groups(held), held["node"].to_numpy(), held["text"].combine_chunks()


def segments(size: int, least: Fraction) -> int:
    """Segments of which two sets of at most ``size`` elements each, if similar, share one whole."""
    return math.floor(2 * size * (1 - least) / (1 + least)) + 1


def size_bands(largest: int, least: Fraction) -> list[int]:
    """Lower limits of the size bands; similar sets lie in one band or in two adjacent ones."""
    limits = [1]
    while limits[-1] <= largest:
        limits.append(max(limits[-1] + 1, limits[-1] * 27 // 20, math.ceil(limits[-1] / least)))
    return limits


def segment_keys(elements: np.ndarray, least: Fraction) -> np.ndarray:
    """Index keys of a set of hashes: any two different sets as similar as ``least`` share one.

    A band of sizes hashes all possible elements into one segment more than such sets can
    differ in elements, so at least one segment has the same subset in both. Its hash is a key.
    An empty subset would be shared with too many other sets: it costs less to give its allowance
    to the next segment, and to index that one with each element left out in turn. Of the runs of
    equal empty segments, one at least is followed by a segment that differs by no more elements
    than the run is long. So two in a row go with the next segment without any two elements, and
    three in a row are a key. Subsets of one element are treated like empty ones in bands where
    these extra keys are few.
    """
    n = len(elements)
    limits = size_bands(math.ceil(n * 2 / least) + 2, least)
    band = int(np.searchsorted(limits, n, "right")) - 1
    out = []
    for scheme in (band, band + 1):
        lowest = math.ceil(least * limits[scheme])
        if scheme > band and n < lowest:
            continue  # no similar set is that large
        m = segments(limits[scheme + 1] - 1, least)
        if m == 1:
            continue  # only equal sets are that similar
        value = mix(elements + np.uint64(scheme + 1))
        place = (value % np.uint64(m)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        value, held = mix(value)[order], np.bincount(place, minlength=m)
        ends = np.cumsum(held)
        starts = ends - held
        before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value)])
        sums = before[ends] - before[starts]
        names = mix(sums + np.arange(scheme * 1_000_003, scheme * 1_000_003 + m, dtype=np.uint64))
        mean = lowest / m
        sparse = held <= int(math.exp(-mean) * (1 + mean) ** 2 <= 0.25)
        at = np.flatnonzero(sparse)
        after = (at + 1) % m
        owner = np.repeat(np.arange(len(at)), held[after])
        own = value[ragged(starts[after], held[after])]
        out += [names[~sparse], mix(sums[after] + names[at] * np.uint64(3)), mix(sums[after][owner] - own + names[at][owner] * np.uint64(3))]
        for i in at[sparse[after]].tolist():
            j, k = (i + 1) % m, (i + 2) % m
            own = value[starts[k] : ends[k]]
            a, b = np.triu_indices(len(own), 1)
            less = np.concatenate([np.zeros(1, np.uint64), own, own[a] + own[b]])
            pair = names[i : i + 1] * np.uint64(5) + names[j : j + 1] * np.uint64(7)
            out.append(mix(sums[k] - less + pair))
            if sparse[k]:
                out.append(mix(names[k : k + 1] * np.uint64(11) + pair))
    return np.unique(np.concatenate(out)) if out else np.zeros(0, np.uint64)
