"""Split pieces to reduce padding in packed sequences, and compute the placement of each resulting part.

Planning uses only a length histogram. Pieces of equal length are identified by rank, so a single rank range can
represent any number of them.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

from slotcast.llm.cutting_stock import CuttingStockPlan, plan_cuts


class Cut(NamedTuple):
    """An instruction to split ``count`` parts of ``length`` tokens in two at token offset ``at``."""

    length: int
    count: int
    at: int


class PartRange(NamedTuple):
    """The parts starting at token offset ``skip`` in pieces of ``length`` with ranks in ``[from_rank, to_rank)``."""

    length: int
    from_rank: int
    to_rank: int
    skip: int = 0


def plan_with_cuts(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> tuple[CuttingStockPlan, list[Cut]]:
    """Pack whole pieces, then split and replan while padding exceeds ``max_padding`` and the plan keeps improving."""
    n_tokens = sum(length * count for length, count in histogram.items())
    min_sequences = -(-n_tokens // capacity)
    plan = plan_cuts(histogram, capacity)
    cuts = []
    part_counts = Counter(histogram)
    while (
        plan.n_sequences > min_sequences
        and n_tokens < (1 - max_padding) * plan.n_sequences * capacity
    ):
        new_cuts = list(
            _find_gap_filling_cuts(plan, capacity, plan.n_sequences - min_sequences)
        )
        for length, count, split_at in new_cuts:
            part_counts[length] -= count
            part_counts[split_at] += count
            part_counts[length - split_at] += count
        candidate_plan = plan_cuts(+part_counts, capacity)
        if candidate_plan.n_sequences >= plan.n_sequences:
            break
        plan, cuts = candidate_plan, cuts + new_cuts
    return plan, cuts


def iter_placements(
    histogram: Mapping[int, int], plan: CuttingStockPlan, cuts: list[Cut]
) -> Iterator[tuple[int, ...]]:
    """Yield each ``PartRange``'s fields, then its part length, first slot, first sequence, slots per sequence and offset."""
    ranges_by_length = defaultdict(
        deque,
        {
            length: deque([PartRange(length, 0, count)])
            for length, count in histogram.items()
        },
    )
    for length, count, split_at in cuts:
        for part_range in _take_ranges(ranges_by_length[length], count):
            ranges_by_length[split_at].append(part_range)
            ranges_by_length[length - split_at].append(
                part_range._replace(skip=part_range.skip + split_at)
            )
    first_sequence = 0
    for pattern, n_sequences in plan.patterns:
        offset = 0
        for length, group in groupby(pattern):
            slots_per_sequence = len(list(group))
            first_slot = 0
            for part_range in _take_ranges(
                ranges_by_length[length], n_sequences * slots_per_sequence
            ):
                yield *part_range, length, first_slot, first_sequence, slots_per_sequence, offset
                first_slot += part_range.to_rank - part_range.from_rank
            offset += length * slots_per_sequence
        first_sequence += n_sequences


def _find_gap_filling_cuts(
    plan: CuttingStockPlan, capacity: int, n_excess: int
) -> Iterator[Cut]:
    """Yield the cuts needed to redistribute the ``n_excess`` least-filled sequences among the others.

    The longest piece is assigned to the largest gap first, and is split if it does not fit.
    """
    unplaced, gaps = Counter(), Counter()
    for pattern, n_sequences in sorted(plan.patterns, key=lambda entry: sum(entry[0])):
        n_removed = min(n_sequences, n_excess)
        n_excess -= n_removed
        gaps[capacity - sum(pattern)] += n_sequences - n_removed
        for length in pattern:
            unplaced[length] += n_removed
    max_length = capacity
    for gap_size in range(capacity - 1, 0, -1):
        while gaps[gap_size] and max_length:
            count = min(gaps[gap_size], unplaced[max_length])
            gaps[gap_size] -= count
            unplaced[max_length] -= count
            if not count:
                max_length -= 1
            elif max_length > gap_size:
                unplaced[max_length - gap_size] += count
                yield Cut(max_length, count, gap_size)
            else:
                gaps[gap_size - max_length] += count


def _take_ranges(ranges: deque[PartRange], count: int) -> Iterator[PartRange]:
    while count:
        part_range = ranges.popleft()
        end = min(part_range.from_rank + count, part_range.to_rank)
        if end < part_range.to_rank:
            ranges.appendleft(part_range._replace(from_rank=end))
        count -= end - part_range.from_rank
        yield part_range._replace(to_rank=end)
