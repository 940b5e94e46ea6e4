"""The parameters of a ranking run."""

from __future__ import annotations

from dataclasses import dataclass

# Defaults that existing edge lists and published rankings rely on: the sentinel id for
# "no node", the damping factor, and the divisor of the teleport term.
NO_NODE_SENTINEL = "0"
DAMPING = 0.85
TELEPORT_N = 4


@dataclass(frozen=True)
class RankSettings:
    """Settings for PageRank initialisation and iteration.

    Ranks are initialised to ``1 / n``. Each iteration sets a rank to
    ``(1 - damping) / teleport_n + damping * inbound_mass``.

    Attributes:
        iterations: The number of iterations. Zero keeps the initial ranks.
        damping: The fraction of a vertex's rank that is propagated along its outgoing links.
        teleport_n: The divisor of the teleport term. ``None`` means ``n``.
        n: The node count to use. ``None`` means the count measured in the input.
    """

    iterations: int = 1
    damping: float = DAMPING
    teleport_n: float | None = TELEPORT_N
    n: int | None = None

    def __post_init__(self) -> None:
        if self.iterations < 0:
            raise ValueError(f"iterations must not be negative, got {self.iterations}")
        if not 0 <= self.damping <= 1:
            raise ValueError(f"damping must lie between 0 and 1, got {self.damping}")
        if self.teleport_n is not None and not self.teleport_n > 0:
            raise ValueError(f"teleport_n must be positive, got {self.teleport_n}")
        if self.n is not None and self.n <= 0:
            raise ValueError(f"n must be positive, got {self.n}")

    def start(self, measured_n: int) -> float:
        """Return the initial rank of every vertex."""
        return 1 / self._node_count(measured_n)

    def teleport(self, measured_n: int) -> float:
        """Return the teleport term, which is the updated rank of a vertex with no inbound links."""
        return (1 - self.damping) / (self.teleport_n or self._node_count(measured_n))

    def _node_count(self, measured_n: int) -> int:
        # Avoid division by zero. An empty graph has no ranks, so the divisor does not matter.
        return self.n or max(measured_n, 1)
