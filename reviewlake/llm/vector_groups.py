"""Near-duplicate vectors by an inverted multi-index.

Each half of the vectors has a codebook of its own; pairs of codewords form a grid of
cells, and a vector is stored in its nearest one. To find a vector's neighbours, cells are
visited in the order of the sum of both distances, until as much has been covered as a
neighbour at the threshold needs at the target recall. All pairs met are verified.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.components import connected_components
from reviewlake.llm.vectors import matrix, unit, usable
from reviewlake.session import materialize

CODEWORDS = 4096  # of each half at most
RECALL = 0.97  # of one search; a pair is also found from its other end
SAMPLE = 20_000, 65_536  # vectors that the codebooks are fitted on, for the smallest and the largest ones
BLOCK = 2048  # vectors of either side that are compared at once
BUNDLE = 16_384  # rows of the cells that one call compares, about
PAIRS = 500_000  # links that are gathered before they are counted


class Grid(NamedTuple):
    """Codebooks of the two halves, and how far beyond the nearest cell a search goes."""

    books: tuple[np.ndarray, np.ndarray]
    slack: float


def _distances(rows: np.ndarray, book: np.ndarray) -> np.ndarray:
    return (rows**2).sum(1)[:, None] - 2 * rows @ book.T + (book**2).sum(1)


def _nearest(rows: np.ndarray, book: np.ndarray) -> np.ndarray:
    """The codeword nearest to each row; few rows at a time, as all distances at once take much memory."""
    return np.concatenate([_distances(rows[at:at + 2048], book).argmin(1) for at in range(0, len(rows), 2048)])


def _codebook(rows: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    book = rows[rng.choice(len(rows), min(size, len(rows)), replace=False)]
    for _ in range(6):
        nearest = _nearest(rows, book)
        sums = np.zeros_like(book)
        np.add.at(sums, nearest, rows)
        counts = np.bincount(nearest, minlength=len(book))[:, None]
        book = np.where(counts > 0, sums / np.maximum(counts, 1), book)
    return book


def _halves(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    half = rows.shape[1] // 2
    return rows[:, :half], rows[:, half:]


def fit_grid(sample: np.ndarray, threshold: float, codewords: int, recall: float = RECALL) -> Grid:
    """Codebooks of a sample of unit vectors, and the slack for the target recall.

    The slack is measured on vectors made at exactly the threshold from those of the
    sample, the hardest neighbours to find.
    """
    rng = np.random.default_rng(11)
    sample = np.tile(sample, (-(-1000 // len(sample)), 1))  # few vectors are moved several times
    books = tuple(_codebook(h, codewords, rng) for h in _halves(sample))
    noise = rng.normal(size=sample.shape)
    noise -= (noise * sample).sum(1, keepdims=True) * sample
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-300)
    moved = threshold * sample + np.sqrt(1 - threshold**2) * noise
    needed = np.zeros(len(sample))
    for own, other, book in zip(_halves(sample), _halves(moved), books, strict=True):
        near, far = book[_nearest(own, book)], book[_nearest(other, book)]
        needed += ((own - far)**2).sum(1) - ((own - near)**2).sum(1)
    return Grid(books, float(np.quantile(needed, recall)) + 1e-9)


def visited_cells(grid: Grid, rows: np.ndarray) -> Iterator[np.ndarray]:
    """For each vector, the cells to search, nearest first; the first is the one it is stored in.

    Multi-sequence traversal: both halves' codewords are sorted by distance, and the search
    moves outwards through the sums of the two sorted sequences.
    """
    first, second = (_distances(h, b) for h, b in zip(_halves(rows), grid.books, strict=True))
    width = len(grid.books[1])
    order_1, order_2 = first.argsort(1, kind="stable"), second.argsort(1, kind="stable")
    first, second = np.take_along_axis(first, order_1, 1), np.take_along_axis(second, order_2, 1)
    first, second = first - first[:, :1], second - second[:, :1]
    for a, b, i, j in zip(first, second, order_1, order_2, strict=True):
        # Within the slack, each first-half codeword goes with a prefix of the second half's.
        reach = np.searchsorted(b, grid.slack - a[a <= grid.slack], "right")
        x = np.repeat(np.arange(len(reach)), reach)
        y = np.arange(len(x)) - np.repeat(np.cumsum(reach) - reach, reach)
        yield (i[x] * width + j[y])[(a[x] + b[y]).argsort(kind="stable")]


def home_cells(grid: Grid, rows: np.ndarray) -> np.ndarray:
    """The cell that each vector is stored in."""
    first, second = (_distances(h, b).argmin(1) for h, b in zip(_halves(rows), grid.books, strict=True))
    return first * len(grid.books[1]) + second


def _filled(cells: DataFrame, count: int) -> np.ndarray:
    """Which of ``count`` cells occur in the column ``cell``; one bit for each comes to the driver."""
    number = F.col("cell").cast("long") + 1
    parts = cells.groupBy(F.bitmap_bucket_number(number).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")).collect()
    out = np.zeros((-(-count // 32768), 4096), np.uint8)
    for part in parts:
        out[part["at"] - 1] = np.frombuffer(part["bits"], np.uint8)
    return np.unpackbits(out.reshape(-1), bitorder="little")[:count].astype(bool)


def _stars(a: np.ndarray, b: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that hang connected nodes on one of them; a and b are positions in ``nodes``."""
    label = np.arange(len(nodes))
    while True:
        least = label.copy()
        np.minimum.at(least, a, label[b])
        np.minimum.at(least, b, label[a])
        least = least[least]
        if (least == label).all():
            break
        label = least
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _compare(table: pa.Table, width: int, threshold: float, cells: int) -> pa.Table:
    """Links between the visitors and the members of each cell in the table, counted once for either end."""
    visiting = table["visits"].is_null().to_numpy()
    rows, nodes, copies = unit(matrix(table["embedding"], width)), table["node"].to_numpy(), table["copies"].to_numpy()
    homes = table["home"].to_numpy()
    # Which member visits which cell, as sorted numbers.
    visits = table["visits"].combine_chunks()
    owner = np.repeat(np.arange(len(nodes)), pc.fill_null(pc.list_value_length(visits), 0).to_numpy())
    visits = np.append(np.sort(owner * cells + visits.flatten().to_numpy()), -1)
    links, ends_a, ends_b = np.zeros(len(nodes), np.int64), [], []

    def settle(pairs: list[tuple[np.ndarray, np.ndarray]]) -> None:
        a, b = map(np.concatenate, zip(*pairs, strict=True))
        a, b = a[nodes[a] != nodes[b]], b[nodes[a] != nodes[b]]
        np.add.at(links, a, copies[b])
        # The member counts the visitor itself if it visits that one's cell in turn.
        back = b * cells + homes[a]
        missed = visits[np.searchsorted(visits[:-1], back)] != back
        np.add.at(links, b[missed], copies[a[missed]])
        near, far = _stars(a, b, np.arange(len(nodes)))
        ends_a.append(nodes[near])
        ends_b.append(nodes[far])

    group = [table[c].to_numpy() for c in ("j", "i", "cell")]
    order = np.lexsort([visiting, *group])
    starts = np.flatnonzero(np.any([np.diff(g[order], prepend=-1) != 0 for g in group], axis=0))
    found, waiting = [], 0
    for low, high in zip(starts, np.append(starts[1:], len(order)), strict=True):
        middle = low + np.searchsorted(visiting[order[low:high]], True)
        members = order[low:middle]
        for at in range(middle, high if len(members) else middle, 256):
            part = order[at:min(at + 256, high)]
            a, b = np.nonzero(rows[part] @ rows[members].T >= threshold)
            found.append((part[a], members[b]))
            waiting += len(a)
            if waiting > PAIRS:
                settle(found)
                found, waiting = [], 0
    if found:
        settle(found)
    some = np.flatnonzero(links)
    ends_a, ends_b = np.concatenate(ends_a or [some[:0]]), np.concatenate(ends_b or [some[:0]])
    return pa.table({"a": np.concatenate([nodes[some], ends_a]), "b": pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(ends_b, pa.int64())]),
                     "links": np.concatenate([links[some], np.zeros(len(ends_a), np.int64)])})


def _links(nodes: DataFrame, width: int, threshold: float, codewords: int | None, recall: float) -> DataFrame:
    """Links between vectors of one length: (a, b, links), with b null where links of a are counted."""
    size = nodes.count()
    codewords = codewords or max(min(round(4 * size**0.5), size // 8, CODEWORDS), 1)
    sample = nodes.select("embedding").orderBy(F.xxhash64("node")).limit(min(max(16 * codewords, SAMPLE[0]), SAMPLE[1])).toArrow()
    grid = fit_grid(unit(matrix(sample["embedding"], width)), threshold, codewords, recall)
    cells = len(grid.books[0]) * len(grid.books[1])

    def in_batches(run: Callable[[np.ndarray], list | np.ndarray], kind: str) -> Column:
        def mapped(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield pa.array(run(unit(matrix(batch, width))), pa.list_(pa.int32()) if kind == "array<int>" else pa.int32())

        mapped.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
        return F.arrow_udf(mapped, kind)("embedding")

    filled = _filled(nodes.select(in_batches(lambda rows: home_cells(grid, rows), "int").alias("cell")), cells)
    visits = in_batches(lambda rows: [found[filled[found]] for found in visited_cells(grid, rows)], "array<int>")
    placed = materialize(nodes.select("node", "copies", "embedding", visits.alias("visits")))
    placed = placed.withColumn("home", F.get("visits", F.lit(0)))
    visitors = placed.select("node", "copies", "embedding", "home", F.explode("visits").alias("cell"), F.lit(None).cast("array<int>").alias("visits"))
    members = placed.select("node", "copies", "embedding", "home", F.col("home").alias("cell"), "visits")
    # Blocks of each cell's members and visitors; cells without members take no visitors.
    blocks = lambda side, name: side.groupBy(F.col("cell").alias(f"{name}_cell")).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    sizes = F.broadcast(materialize(blocks(members, "m").join(blocks(visitors, "v"), F.col("m_cell") == F.col("v_cell")).select(F.col("m_cell").alias("of"), "m", "v")))
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["node", "copies", "embedding", "home", "cell", "visits"]
    met = (members.join(sizes, F.col("cell") == F.col("of")).select(*columns, own("m").alias("i"), every("v").alias("j"))
           .unionByName(visitors.join(sizes, F.col("cell") == F.col("of")).select(*columns, own("v").alias("j"), every("m").alias("i"))))
    copies = placed.agg(F.sum(F.size("visits"))).first()[0]
    bundle = F.pmod(F.xxhash64("cell", "i", "j"), F.lit(-(-copies // BUNDLE))).alias("bundle")
    return materialize(met.groupBy(bundle).applyInArrow(lambda table: _compare(table, width, threshold, cells), "a long, b long, links long"))


def vector_groups(vectors: DataFrame, threshold: float = 0.9, codewords: int | None = None, recall: float = RECALL) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for vectors linked by a cosine of ``threshold`` or more.

    n_links counts the other vectors linked directly, component_id is the smallest vec_id
    that links reach, and a vector is kept if that is its own. Each half has four
    times as many ``codewords`` as the root of the number of distinct vectors, up to 4,096,
    unless told otherwise: most cells are empty and cost nothing, the others hold few vectors. Vectors that are null or zero or
    hold null or non-finite components link with nothing, others with those of their own
    length. Needs ``vec_id`` (unique; rows where it is null are left out) and ``embedding``;
    other columns are ignored.
    """
    vectors = vectors.filter("vec_id is not null")
    key = F.when(usable(F.col("embedding")), F.concat_ws("-", F.size("embedding"), F.xxhash64("embedding"), F.hash("embedding")))
    rows = vectors.select("vec_id", "embedding", key.alias("same"))
    # Equal vectors are compared as one.
    nodes = materialize(rows.filter("same is not null").groupBy("same")
                        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")))
    found = vectors.sparkSession.createDataFrame([], "a long, b long, links long")
    for (width,) in nodes.select(F.size("embedding")).distinct().collect():
        found = found.unionByName(_links(nodes.filter(F.size("embedding") == width), width, threshold, codewords, recall))
    counts = found.groupBy(F.col("a").alias("counted")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.filter("b is not null").select("a", "b")).withColumnRenamed("node", "linked")
    named = (nodes.select("same", "node", "copies").join(counts, F.col("node") == F.col("counted"), "left").join(groups, F.col("node") == F.col("linked"), "left")
             .select(F.col("same").alias("as"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component")))
    component = F.coalesce("component", "vec_id")
    return (rows.select("vec_id", "same").join(named, F.col("same") == F.col("as"), "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")))
