"""How often pairs of voters agree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ballots counted together; each such group gives one row per pair of its voters.
BALLOTS = 4096


def pair_agreement(votes: DataFrame, ballot: str, voter: str, vote: str) -> DataFrame:
    """(voter_a, voter_b, n_common, n_same) for every pair of voters that share a ballot.

    ``votes`` has one row per ballot and voter.  A group of ballots becomes one table of ballots by
    voters for each kind of vote; the product of such a table with itself counts all
    pairs at once, so no list of pairs is made for single ballots.  Memory grows with
    the square of the number of voters, which should be some thousands at most.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current, seen = [], None, 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0] != current:
                    current, seen = row[0], seen + 1
                    if seen > BALLOTS:
                        yield pairs(held)
                        held, seen = [], 1
                held.append(row)
        if held:
            yield pairs(held)

    def pairs(rows: list[tuple]) -> pa.RecordBatch:
        # Text is compared by code point, as Python sorts it.
        ballots, voters, kinds = ({v: i for i, v in enumerate(sorted(set(c)))} for c in zip(*rows))
        table = np.zeros((len(kinds), len(ballots), len(voters)), dtype=np.float32)
        for b, v, k in rows:
            table[kinds[k], ballots[b], voters[v]] = 1
        took_part = table.sum(axis=0)
        common, same = took_part.T @ took_part, sum(t.T @ t for t in table)
        a, b = np.nonzero(np.triu(common, 1))
        names = pa.array(list(voters), pa.string())
        return pa.RecordBatch.from_arrays([names.take(pa.array(a)), names.take(pa.array(b)), pa.array(common[a, b].astype(np.int64)), pa.array(same[a, b].astype(np.int64))], ["voter_a", "voter_b", "n_common", "n_same"])

    rows = votes.select(F.col(ballot).cast("string"), F.col(voter).cast("string"), F.col(vote).cast("string"))
    counted = rows.repartition(ballot).sortWithinPartitions(ballot).mapInArrow(count, "voter_a string, voter_b string, n_common long, n_same long")
    return counted.groupBy("voter_a", "voter_b").agg(F.sum("n_common").alias("n_common"), F.sum("n_same").alias("n_same"))
