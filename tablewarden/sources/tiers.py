"""Size-tiered compaction policy: merge small commits to keep reads fast while rarely rewriting large files."""

from collections.abc import Sequence

# Number of commits in a date partition or bucket that triggers compaction.
COMPACTION_THRESHOLD = 16


def count_commits_to_compact(sizes: Sequence[int]) -> int:
    """Return how many of the newest commits to compact (at least two, if available), given their sizes oldest first.

    An older commit is included only if the newer ones total at least half its size. Commits therefore form tiers of
    increasing size, and write amplification grows logarithmically with table size.
    """
    count = min(2, len(sizes))
    while count < len(sizes) and sizes[-count - 1] <= 2 * sum(sizes[-count:]):
        count += 1
    return count
