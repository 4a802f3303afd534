"""Find which members of a group are connected by an expensive predicate, without materializing all pairs.

Each task processes one bounded-size tile at a time and emits at most one link per member. A group too large for
one tile is split into blocks, and the same few pivots are replicated to every block. Members that reach the pivots'
main cluster are resolved, which handles large groups of near-duplicates in linear time. Only the unresolved
(``loose``) members are then compared with the whole group, block by block. A pair is skipped only if it is already
connected.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.plans.joins import lookup_join
from tablewright.plans.tasks import Columns, map_partitions
from tablewright.plans.workspace import stored

PIVOTS = 12

# Takes a tile's payloads and returns a predicate that flags which candidates are linked to a given member.
type LinkTest = Callable[[Sequence], Callable[[int, np.ndarray], np.ndarray]]

_OUTPUT_ROWS = 10_000
# Member roles within a tile.
_PLAIN, _IN_BLOCK, _PIVOT, _SETTLED = range(4)


def _find_cluster_roots(
    is_linked: Callable, count: int, connected: np.ndarray, unvisited: np.ndarray
) -> np.ndarray:
    """Return each member's cluster root. ``connected`` members share a cluster and are not compared to each other."""
    roots = np.arange(count)
    frontier = connected.tolist()
    roots[connected] = connected[:1]
    while len(unvisited) > (not frontier):
        member, unvisited = (
            (frontier.pop(), unvisited) if frontier else (unvisited[0], unvisited[1:])
        )
        linked = is_linked(member, unvisited)
        roots[unvisited[linked]] = roots[member]
        frontier += unvisited[linked].tolist()
        unvisited = unvisited[~linked]
    return roots


def _compute_tile_links(test: LinkTest, rows: list[tuple]) -> Iterator[tuple]:
    """Yield ``(group, id, root, loose)`` for each linked or unresolved member of a tile."""
    (group, *_), _, ids, payloads, roles = zip(*rows)
    is_linked, roles = test(payloads), np.array(roles)
    roots = _find_cluster_roots(
        is_linked,
        len(ids),
        np.flatnonzero(roles == _SETTLED),
        np.flatnonzero(roles != _SETTLED),
    )
    is_loose = (roles == _IN_BLOCK) | (roles == _PIVOT)
    pivots = np.flatnonzero(roles == _PIVOT)
    if len(pivots):
        # Choose the main cluster from the pivots alone so that it is the same in every block.
        is_loose &= (
            roots
            != roots[
                np.bincount(
                    _find_cluster_roots(is_linked, len(ids), pivots[:0], pivots)[pivots]
                ).argmax()
            ]
        )
    for member in np.flatnonzero(is_loose | (roots != np.arange(len(ids)))):
        yield group, ids[member], ids[roots[member]], bool(is_loose[member])


def _link_within_tiles(
    members: DataFrame, tiles: Column, role: Column, test: LinkTest
) -> DataFrame:
    def link_partition(batches: Iterator[pa.RecordBatch]) -> Columns:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        links = (
            link
            for _, tile in groupby(rows, itemgetter(0, 1))
            for link in _compute_tile_links(test, list(tile))
        )
        return (list(zip(*batch)) for batch in batched(links, _OUTPUT_ROWS))

    tiled = members.select(
        "group", F.explode(tiles).alias("tile"), "id", "payload", role.alias("role")
    )
    sorted_tiles = tiled.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", "id"
    )
    return stored(
        map_partitions(
            sorted_tiles,
            link_partition,
            "group long, id long, root long, loose boolean",
        ),
        "links",
    )


def find_spanning_links(members: DataFrame, test: LinkTest) -> DataFrame:
    """Return links (``id``, ``root``) spanning exactly the connected components that ``test`` defines in each group.

    ``members`` has the columns ``group``, ``id``, ``payload``, and the group's ``size`` and number of ``blocks``.
    It is scanned a second time if any group has unresolved members.
    """
    num_blocks = F.col("blocks")
    member_hash = F.xxhash64("id", "group")
    role = F.when(num_blocks == 1, _PLAIN).when(
        F.pmod(F.xxhash64(member_hash), F.col("size")) < PIVOTS, _PIVOT
    )
    initial_tiles = F.when(
        role == _PIVOT, F.sequence(F.lit(0), num_blocks - 1)
    ).otherwise(F.array(F.pmod(member_hash, num_blocks)))
    links = _link_within_tiles(members, initial_tiles, role.otherwise(_IN_BLOCK), test)
    if not links.filter("loose").isEmpty():
        loose_members = stored(
            links.filter("loose").select("group", "id", "loose").distinct(),
            "loose-members",
        )
        unresolved_groups = lookup_join(
            members, loose_members.groupBy("group").count(), ["group"], "inner"
        )
        # Loose blocks are numbered first and paired with every block. Resolved blocks pair only with loose blocks.
        num_loose_blocks = F.ceil(num_blocks * (F.col("count") / F.col("size")))
        is_loose = F.col("loose")
        block_id = F.when(is_loose, F.pmod(member_hash, num_loose_blocks)).otherwise(
            num_loose_blocks + F.pmod(member_hash, num_blocks)
        )
        paired_blocks = F.sequence(
            F.lit(0), num_loose_blocks + F.when(is_loose, num_blocks).otherwise(0) - 1
        )
        tiles = F.transform(
            paired_blocks,
            lambda other_id: F.greatest(block_id, other_id) * num_loose_blocks
            + F.least(block_id, other_id),
        )
        role = F.when(is_loose, _PLAIN).otherwise(_SETTLED)
        links = links.unionByName(
            _link_within_tiles(
                lookup_join(unresolved_groups, loose_members, ["group", "id"]),
                tiles,
                role,
                test,
            )
        )
    return links.filter("id != root").select("id", "root")
