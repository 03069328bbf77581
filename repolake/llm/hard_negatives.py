"""Hard negatives: for an anchor and a row of its label, the nearest rows of other labels.

Anchors are clustered by direction.  A cluster sorts the rows once by an upper bound on
their inner products with any of its members: a row at angle t from the centre can't be nearer
to a member than t less the cluster's radius.  Every member walks this shared list and stops
where the bound proves that no later row can enter its result.

Rows are dealt into blocks, and each block meets all anchors.  A block is as large as the
set of anchors, within limits, so that sending anchors to all blocks moves about as many rows as
the table has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolake.llm.streams import runs
from repolake.session import stored

SCALE = 256
LEAST_BLOCK, MOST_BLOCK = 1 << 12, 1 << 16
# Centres are fitted on a sample of about so many anchors, one for every few of them.
SAMPLE, PER_CENTRE, MOST_CENTRES = 4096, 32, 64
# Members that walk a list together, and rows that they take in one step.
MEMBERS, STEP = 256, 2048


def _matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones are filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    made = np.zeros((len(vectors), max(width, lengths.max(initial=0))))
    made[np.arange(made.shape[1]) < lengths[:, None]] = np.floor(vectors.flatten().to_numpy().astype(float) * SCALE)
    return made


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def _angles(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(_directions(vectors) @ centre, -1, 1))


def fit_centres(sample: np.ndarray, rounds: int = 8) -> np.ndarray:
    """Directions that lie in the middle of groups of the sampled vectors."""
    points = _directions(sample)
    centres = points[:min(MOST_CENTRES, -(-len(points) // PER_CENTRE))]
    for _ in range(rounds):
        nearest = np.argmax(points @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(np.any(sums, axis=1, keepdims=True), _directions(sums), centres)
    return centres


def best_of(query: np.ndarray, score: np.ndarray, row: np.ndarray, count: int) -> np.ndarray:
    """Indexes of the first ``count`` entries of each query: highest score first, then smallest row."""
    order = np.lexsort((row, -score, query))
    firsts = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - firsts < count]


def _walk(rows: tuple, members: tuple, centre: np.ndarray, count: int, share: int) -> tuple[np.ndarray, ...]:
    """Results of some members of one cluster: member, place, row and score."""
    ids, labels, vectors = rows
    own_ids, own_labels, own, tops = members
    lengths, own_lengths = np.linalg.norm(vectors, axis=1), np.linalg.norm(own, axis=1)
    radius = _angles(own, centre).max()
    # Rounding of angles moves a bound by far less than a millionth of the vector's length.
    bound = lengths * (np.cos(np.maximum(_angles(vectors, centre) - radius, 0)) + 1e-6)
    shared = np.argsort(-bound)

    # One query for each positive of a member, or one for the member if positives are sought.
    seek = tops is None
    owner = np.arange(len(own)) if seek else np.repeat(np.arange(len(own)), [len(t) for t in tops])
    place = np.zeros(len(own), int) if seek else np.concatenate([np.arange(len(t)) for t in tops])
    high = np.full(len(owner), np.inf) if seek else np.concatenate(tops).astype(float)
    low = -high if seek else high * share
    found = (np.zeros(0, int), np.zeros(0), np.zeros(0, np.int64))
    # Score of the last entry of each full result.
    worst = np.full(len(owner), -np.inf)
    for first in range(0, len(shared), STEP):
        live = np.flatnonzero(own_lengths[owner] * bound[shared[first]] >= np.maximum(worst, low / 100) - 1)
        if not len(live):
            break
        seen = shared[first:first + STEP]
        using, back = np.unique(owner[live], return_inverse=True)
        score = (own[using] @ vectors[seen].T)[back]
        fits = (own_labels[owner[live], None] == labels[seen]) == seek
        fits &= (own_ids[owner[live], None] != ids[seen]) & (score <= high[live, None])
        fits &= (100 * score >= low[live, None]) & (score >= worst[live, None])
        score[~fits] = -np.inf
        if len(seen) > count:
            fits &= score >= np.partition(score, len(seen) - count, axis=1)[:, len(seen) - count, None]
        query, column = np.nonzero(fits)
        found = tuple(map(np.concatenate, zip(found, (live[query], score[query, column], ids[seen[column]]), strict=True)))
        kept = best_of(*found, count)
        found = tuple(part[kept] for part in found)
        full, last = np.unique(found[0][::-1], return_index=True)
        last = len(found[0]) - 1 - last
        full, last = (part[np.bincount(found[0])[full] == count] for part in (full, last))
        worst[full] = found[1][last]
    return own_ids[owner[found[0]]], place[found[0]], found[2], found[1]


def _search(centres: np.ndarray, count: int, share: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Let the anchors of each block, which come after its rows, walk the block's lists."""
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = None, []
        for _, new, run in runs(batches):
            if new:
                rows, held = None, []
            candidate = run.column("cluster").is_null().to_numpy(zero_copy_only=False)
            held.append(run.filter(pa.array(candidate)))
            anchors = run.filter(pa.array(~candidate))
            if not len(anchors):
                continue
            if rows is None:
                table = pa.Table.from_batches(held).combine_chunks()
                # Of rows that share an id, the first counts.
                ids, first = np.unique(table["vec_id"].to_numpy(), return_index=True)
                vectors = table["embedding"].combine_chunks()
                rows = ids, table["label"].to_numpy()[first], _matrix(vectors, centres.shape[1])[first]
            clusters = anchors.column("cluster").to_numpy()
            for cluster in np.unique(clusters):
                members = anchors.filter(pa.array(clusters == cluster))
                for at in range(0, len(members), MEMBERS):
                    some = members.slice(at, MEMBERS)
                    tops = some.column("tops")
                    own = (some.column("vec_id").to_numpy(), some.column("label").to_numpy(),
                           _matrix(some.column("embedding"), centres.shape[1]),
                           None if tops.null_count else [np.array(t) for t in tops.to_pylist()])
                    anchor, place, row, score = _walk(rows, own, centres[cluster], count, share)
                    yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(place.astype(np.int32)), pa.array(row),
                                                      pa.array(score.astype(np.int64))], ["anchor_id", "place", "row_id", "score"])
    return searched


def _nearest(rows: DataFrame, anchors: DataFrame, blocks: int, centres: np.ndarray, count: int, share: int) -> DataFrame:
    """The best rows of all blocks for each anchor and place, with their rank."""
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    sent = anchors.withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))
    found = (dealt.unionByName(sent, allowMissingColumns=True).repartition(blocks, "block")
             .sortWithinPartitions("block", "cluster", "vec_id", "label", "embedding")
             .select("block", "cluster", "vec_id", "label", "embedding", "tops")
             .mapInArrow(_search(centres, count, share), "anchor_id long, place int, row_id long, score long"))
    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        share: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that are nearly as near.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` selects the anchors by their vec_id.  A
    component x counts as floor(256 * x), and a score is an inner product.  An anchor's positives are the
    other rows of its label with the highest scores.  A negative scores at least ``share``
    percent of the positive's score and at most all of it.  Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.  Rows with a null id, label or vector, or a component that is null, infinite or
    not a number, take no part.  Of rows that share an id, one counts.  Shorter vectors are filled up
    with zeros.  Scores are exact below 2^46.  Other columns are ignored; an empty table gives no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding"))
    anchors = (rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
               .select("vec_id", "row.*"))
    held, chosen = rows.agg(F.count("*"), F.count_if(is_anchor)).first()
    share_of_anchors = SAMPLE / max(chosen, 1)
    sample = (anchors.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(1 << 20)) < share_of_anchors * (1 << 20))
              .select("embedding").toArrow()["embedding"].combine_chunks())
    centres = fit_centres(_matrix(sample)) if len(sample) else np.zeros((1, 0))
    blocks = -(-held // min(max(chosen, LEAST_BLOCK), MOST_BLOCK)) or 1

    def clustered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = np.argmax(_matrix(batch.column("embedding"), centres.shape[1])[:, :centres.shape[1]] @ centres.T, axis=1)
            yield batch.append_column("cluster", pa.array(nearest.astype(np.int32)))

    kind = rows.schema["embedding"].dataType.simpleString()
    anchors = stored(anchors.mapInArrow(clustered, f"vec_id long, label long, embedding {kind}, cluster int"), "anchors")
    near = stored(_nearest(rows, anchors.withColumn("tops", F.lit(None).cast("array<long>")), blocks, centres, positives, share),
                  "positives")
    tops = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "score"))).getField("score").alias("tops"))
    far = _nearest(rows, anchors.join(tops, "vec_id"), blocks, centres, negatives, share)
    chosen_rows = near.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("row_id").alias("positive_id"),
                              F.col("score").alias("positive_score"))
    return (far.join(chosen_rows, ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
