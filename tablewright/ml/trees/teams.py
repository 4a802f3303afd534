"""Train several boosters together so that they share each pass over the data."""

from collections.abc import Sequence
from contextlib import closing
from functools import partial
from typing import TYPE_CHECKING, NamedTuple

import numpy as np

from tablewright.functions.draws import random_uint64_array, random_uniform_array
from tablewright.ml.trees.gradients import (
    CollectedLevels,
    CandidateSplits,
    Margins,
    HistogramRequest,
    BoostingRound,
    ShuffledLevels,
    Stage,
)
from tablewright.ml.trees.losses import Gradients
from tablewright.ml.trees.nodes import Nodes

if TYPE_CHECKING:
    from tablewright.ml.trees.boosting import Booster

# Sentinels used in place of a node index when seeding round dropout and per-tree feature subsampling.
_DROPOUT_DRAW, _FEATURE_DRAW = -1, -2
_LEAST_GAIN = 1e-6
_TINY = 1e-9
_CUTS_AT_ONCE = 100_000
_TASK_HISTOGRAM_BYTES = 32 << 20

# One round's updates to the stage weights, as (stage index, delta) pairs.
type Reweighting = list[tuple[int, float]]


class BoosterState:
    """Training state of one model, which is fitted on the given ``sample`` of the shared rows."""

    def __init__(self, booster: "Booster", sample: int, start: float):
        self.booster = booster
        self.sample = sample
        self.start = start
        self.stages: list[Stage] = []
        self.reweightings: list[Reweighting] = []
        self._weights = np.zeros(booster.rounds)

    def _dropped(self) -> list[int]:
        if not self.booster.drop_rate:
            return []
        draws = random_uniform_array(
            self.booster.seed,
            len(self.stages),
            _DROPOUT_DRAW,
            np.arange(len(self.stages)),
        )
        return np.flatnonzero(draws < self.booster.drop_rate).tolist()

    def next_round(self) -> BoostingRound:
        booster = self.booster
        last_updates = self.reweightings[-1] if self.stages else []
        additions = [
            (self.stages[stage_idx], self._weights[stage_idx])
            for stage_idx, _ in last_updates
        ]
        additions += [
            (self.stages[stage_idx], -self._weights[stage_idx])
            for stage_idx in self._dropped()
        ]
        seed = booster.seed, len(self.stages)
        return BoostingRound(
            additions,
            self.start,
            self.sample,
            booster.trees_per_round,
            booster.row_share,
            seed,
        )

    def add(self, stage: Stage) -> None:
        """Append a stage. It is fitted to replace any dropped stages, so both it and they are scaled down (DART)."""
        dropped = self._dropped()
        learning_rate = self.booster.learning_rate
        new_weight = 1 / (len(dropped) + learning_rate) if dropped else 1.0
        updates = [
            (stage_idx, -float(self._weights[stage_idx]) * learning_rate * new_weight)
            for stage_idx in dropped
        ]
        self.reweightings.append([*updates, (len(self.stages), new_weight)])
        self.stages.append(stage)
        for stage_idx, delta in self.reweightings[-1]:
            self._weights[stage_idx] += delta


class _Rules(NamedTuple):
    """Tree hyperparameters, each stored as a column vector with one row per tree or node.

    The methods take complex sums, whose real part is the gradient and whose imaginary part is the Hessian.
    """

    max_depth: np.ndarray
    learning_rate: np.ndarray
    feature_share: np.ndarray
    tree_feature_share: np.ndarray
    min_gain: np.ndarray
    min_leaf: np.ndarray
    min_curvature: np.ndarray
    l1_penalty: np.ndarray
    l2_penalty: np.ndarray
    max_step: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "_Rules":
        return _Rules(*(values[rows] for values in self))

    def step_and_merit(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the Newton step and score (twice the loss reduction) of a leaf with these sums."""
        gradient = sums.real
        hessian = np.maximum(sums.imag + self.l2_penalty, _TINY)
        if self.l1_penalty.any():
            gradient = gradient - gradient.clip(-self.l1_penalty, self.l1_penalty)
        step = gradient / hessian
        if np.isinf(self.max_step).all():
            return step, step * gradient
        step = step.clip(-self.max_step, self.max_step)
        return step, step * (2 * gradient - hessian * step)

    def have_room(self, layers: np.ndarray, leaves: int = 1) -> np.ndarray:
        """Return whether the sums meet the minimum Hessian and row count for the given number of ``leaves``."""
        meets_min_hessian = layers[0].imag >= leaves * np.maximum(
            self.min_curvature, _TINY
        )
        return (
            meets_min_hessian & (layers[1].real >= leaves * self.min_leaf)
            if len(layers) > 1
            else meets_min_hessian
        )


def _sample_masks(seeds: np.ndarray, shares: np.ndarray, count: int) -> np.ndarray:
    """Return one boolean mask per seed that samples the given fraction of ``count`` items (at least one)."""
    return random_uint64_array(seeds[:, None], np.arange(count)).argsort(
        1
    ) < np.maximum(1, (shares * count).astype(int))


def _find_best_splits(
    histograms: np.ndarray,
    cuts: CandidateSplits,
    rules: _Rules,
    tree_seeds: np.ndarray,
    node_seeds: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return, for each leaf, whether the gain exceeds the minimum, the best split, and the child sums by layer."""
    left, right = cuts.sides(histograms)
    is_valid = rules.have_room(left) & rules.have_room(right)
    if rules.feature_share.min() < 1:
        is_valid &= _sample_masks(
            node_seeds, rules.feature_share, len(cuts.bin_counts)
        )[:, cuts.column]
    if rules.tree_feature_share.min() < 1:
        is_valid &= _sample_masks(
            tree_seeds, rules.tree_feature_share, cuts.sources.max() + 1
        )[:, cuts.sources[cuts.column]]
    scores = is_valid * (
        rules.step_and_merit(left[0])[1] + rules.step_and_merit(right[0])[1]
    )
    leaves = np.arange(len(scores))
    best_splits = scores.argmax(1)
    gain = (
        scores[leaves, best_splits, None]
        - rules.step_and_merit(left[0, :, :1] + right[0, :, :1])[1]
    )
    split_sums = np.stack(
        [side[:, leaves, best_splits].T for side in (left, right)], axis=-1
    )
    return (
        (gain > np.maximum(rules.min_gain, _LEAST_GAIN))[:, 0],
        best_splits,
        split_sums,
    )


def _choose(
    cuts: CandidateSplits,
    rules: _Rules,
    trees: np.ndarray,
    seeds: Sequence[np.ndarray],
    histograms: np.ndarray,
    at: np.ndarray,
) -> list[np.ndarray]:
    """Run ``_find_best_splits`` in batches. ``at`` holds each leaf's index into the ``trees`` and ``seeds`` arrays."""
    batch_size = 1 + _CUTS_AT_ONCE // histograms.shape[2]
    results = [
        _find_best_splits(
            histograms[:, batch],
            cuts,
            rules.take(trees[at[batch]]),
            *(s[at[batch]] for s in seeds),
        )
        for batch in (
            slice(start, start + batch_size) for start in range(0, len(at), batch_size)
        )
    ]
    return list(map(np.concatenate, zip(*results)))


class BoosterGroup:
    """Independent boosters trained together. All must have the same number of rounds and of trees per round."""

    def __init__(
        self,
        members: Sequence[BoosterState],
        cuts: CandidateSplits,
        gradients: Gradients,
    ):
        self.members = members
        self.cuts = cuts
        self.trees = members[0].booster.trees_per_round
        boosters = [member.booster for member in members for _ in range(self.trees)]
        self.rules = _Rules(
            *(
                np.array([[getattr(booster, name)] for booster in boosters])
                for name in _Rules._fields
            )
        )
        self.seeds = np.array([booster.seed for booster in boosters])
        self.row_share = np.mean([booster.row_share for booster in boosters])
        samples = [member.sample for member in members]
        roots = Nodes.leaves(len(boosters))
        count_rows = bool(self.rules.min_leaf.max() > 1)
        self.first_request = HistogramRequest(
            gradients,
            samples,
            cuts.feature_bins,
            roots,
            roots.left,
            count_rows=count_rows,
        )

    def boost(self, margins: Margins) -> None:
        (num_layers, num_roots, num_bins), num_rounds = (
            self.first_request.shape,
            self.members[0].booster.rounds,
        )
        round_bytes = (
            16
            * num_layers
            * int(num_bins)
            * sum(1 << depth - 1 for depth in self.rules.max_depth.ravel().tolist())
        )
        num_tasks = min(
            num_roots, 1 + margins.partitions * round_bytes // _TASK_HISTOGRAM_BYTES
        )
        can_collect = margins.may_collect(num_rounds * round_bytes)
        request = self.first_request._replace(
            tree_rows=int(margins.partition_rows * self.row_share)
        )
        for round_idx in range(num_rounds):
            margins.begin([member.next_round() for member in self.members])
            with closing(
                CollectedLevels(margins)
                if can_collect
                else ShuffledLevels(margins, num_tasks)
            ) as levels:
                nodes, tree_ids, values = self._grow(levels, request, round_idx)
            for member_idx, member in enumerate(self.members):
                ids = np.flatnonzero(tree_ids // self.trees == member_idx)
                member_nodes = Nodes(
                    nodes.feature[ids],
                    nodes.cut[ids],
                    np.searchsorted(ids, nodes.left[ids]),
                )
                member.add(Stage.of(self.trees, member_nodes, values[ids]))

    def _grow(
        self,
        levels: CollectedLevels | ShuffledLevels,
        request: HistogramRequest,
        round_idx: int,
    ) -> tuple[Nodes, np.ndarray, np.ndarray]:
        """Grow one round's trees and return the nodes, with each node's tree index and value.

        Uses histogram subtraction: only the sibling with the smaller Hessian sum is computed from the data, and the
        other is derived by subtracting it from the parent.
        """
        nodes = request.nodes
        leaves = request.leaves
        tree_ids = request.leaves
        parent_positions = None
        tree_seeds = random_uint64_array(
            self.seeds, round_idx, _FEATURE_DRAW, tree_ids % self.trees
        )
        seeds = random_uint64_array(self.seeds, round_idx, tree_ids % self.trees)
        sums = []
        for depth in range(1, self.rules.max_depth.max() + 1):
            rules = self.rules.take(tree_ids[leaves])
            evaluator = partial(
                _choose,
                self.cuts,
                self.rules,
                tree_ids[leaves],
                (tree_seeds[tree_ids[leaves]], seeds[leaves]),
            )
            should_split, best_splits, split_sums = levels.judged(
                request, parent_positions, evaluator
            )
            if parent_positions is None:
                sums.append(split_sums[:, 0].sum(1))
            to_split = np.flatnonzero(should_split)
            parents = leaves[to_split]
            rules = rules.take(to_split)
            child_sums = split_sums[to_split].swapaxes(0, 1)
            children = nodes.size + np.arange(2 * len(to_split)).reshape(-1, 2)
            nodes = nodes.split(
                parents,
                self.cuts.column[best_splits[to_split]],
                self.cuts.cut[best_splits[to_split]],
            )
            tree_ids = np.append(tree_ids, tree_ids[parents].repeat(2))
            seeds = np.append(
                seeds, random_uint64_array(np.arange(2), seeds[parents, None])
            )
            sums.append(child_sums[0].ravel())
            active_pairs = np.flatnonzero(
                (rules.have_room(child_sums, leaves=2) & (depth < rules.max_depth)).any(
                    1
                )
            )
            if not len(active_pairs):
                break
            smaller_child = child_sums[0, active_pairs].imag.argmin(1)
            computed = children[active_pairs, smaller_child]
            derived = children[active_pairs, 1 - smaller_child]
            request = request._replace(nodes=nodes, leaves=computed, depth=depth)
            parent_positions = to_split[active_pairs]
            leaves = np.concatenate([computed, derived])
        rules = self.rules.take(tree_ids)
        steps, _ = rules.step_and_merit(np.concatenate(sums)[:, None])
        return nodes, tree_ids, (-steps * rules.learning_rate / self.trees)[:, 0]
