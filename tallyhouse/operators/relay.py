"""Speculative replay of a high-volume account's balance across segments, in few passes.

All segments are first replayed in parallel from an estimated opening balance. Each replay reports
its closing balance and the range of opening balances that would reject the same withdrawals. An
opening balance in that range gives an exact closing balance. Other segments are retried with a
better estimate.

A well-funded account rejects the same withdrawals for any nearby opening balance, and a low-balance
account with typical amounts soon becomes independent of it, so both converge in a few passes
regardless of length. If estimates fail, replay falls back to one segment per pass, for a total of
about two replays per segment. The result is exact either way.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import islice

# The opening balance to replay each segment from; None for an account's first segment.
OpeningBalances = dict[int, int | None]

# During sequential replay, retry speculation at this interval in case transaction patterns change.
_PASSES_PER_ESTIMATE = 8


@dataclass(frozen=True)
class SegmentResult:
    """The result of replaying one segment from an assumed `opening` balance.

    An opening balance at most `may_fall` lower or `may_rise` higher rejects the same withdrawals.
    `trough` and `peak` bound the running balance, and `step` is a divisor of every withdrawal.
    """

    opening: int
    closing: int
    may_fall: int
    may_rise: int
    trough: int
    peak: int
    step: int


class AccountReplayState:
    """Replay progress for one account, with the exact closing balances so far in `closings`."""

    def __init__(self, segments: Iterable[int]):
        self.closings: list[int] = []
        self._unproven = list(segments)
        self._widest = self._doubtful = len(self._unproven)
        self._tried = self._single_passes = 0

    def advance(self, results: Mapping[int, SegmentResult]) -> OpeningBalances:
        """Record the closing balances that `results` confirm and return the segments to replay."""
        is_initial_pass = not self.closings
        opening = None if is_initial_pass else self.closings[-1]
        unresolved, num_confirmed = {}, 0
        for segment in self._unproven:
            closing, is_exact = _resolve_closing_balance(results.get(segment), opening)
            if not is_exact:
                unresolved[segment] = opening
            elif not unresolved:
                self.closings.append(closing)
                num_confirmed += 1
            opening = closing
        del self._unproven[:num_confirmed]
        batch_size = self._reach(
            is_initial_pass, settled=self._doubtful - len(unresolved)
        )
        self._doubtful, self._tried = len(unresolved), min(batch_size, len(unresolved))
        return dict(islice(unresolved.items(), batch_size))

    def _reach(self, is_initial_pass: bool, settled: int) -> int:
        """Return how many segments to replay. All but the first use an estimated opening balance."""
        if not self._tried:
            return self._widest
        if is_initial_pass:
            return 2
        if self._tried > 1 and 2 * settled > self._tried:
            return self._widest
        if self._tried > 2:
            self._widest = max(self._widest // 2, 2)
        self._single_passes += 1
        return 1 if self._single_passes % _PASSES_PER_ESTIMATE else 2


def _resolve_closing_balance(
    result: SegmentResult | None, opening: int | None
) -> tuple[int, bool]:
    """Return a segment's closing balance for `opening`, and True if exact or False if estimated."""
    if result is None:
        return 0, False
    delta = 0 if opening is None else opening - result.opening
    if -result.may_fall <= delta <= result.may_rise:
        return result.closing + delta, True
    estimate = result.closing if result.trough <= opening <= result.peak else opening
    # Different rejections change the balance only by multiples of `step`, so the remainder is known.
    return estimate + (result.closing + delta - estimate) % result.step, False
