"""The sparse profile layout: which 0-based slot holds which feature."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ProfileLayout:
    """Slot assignment of a user profile (0-based).

    Item ``i``'s rating sits at slot ``i - 1`` for items ``1 .. item_slots``.
    Then come the fixed slots: age, gender code (M = 0, F = 1), occupation code,
    the rating count, and one affinity slot per genre.
    """

    item_slots: int = 1699
    age: int = 1699
    gender: int = 1700
    occupation: int = 1701
    rating_count: int = 1799
    affinity_first: int = 1800
    num_genres: int = 19

    def __post_init__(self) -> None:
        fixed = self.fixed_slots()
        if len(set(fixed)) != len(fixed):
            raise ValueError(f"profile layout has a repeated fixed slot: {fixed}")
        if min(fixed) < self.item_slots:
            raise ValueError(
                f"profile layout collision: item slots 0..{self.item_slots - 1} "
                f"overlap fixed slot {min(fixed)}"
            )
        if self.item_slots < 1 or self.num_genres < 0:
            raise ValueError("profile layout needs at least one item slot")

    @property
    def affinity_slots(self) -> list[int]:
        return [self.affinity_first + g for g in range(self.num_genres)]

    def fixed_slots(self) -> list[int]:
        return [self.age, self.gender, self.occupation, self.rating_count, *self.affinity_slots]

    @property
    def width(self) -> int:
        """Vector width: one more than the largest slot."""
        return max(self.fixed_slots()) + 1

    def item_slot(self, item_id: int) -> int:
        if not 1 <= item_id <= self.item_slots:
            raise ValueError(f"item {item_id} has no slot in this layout")
        return item_id - 1


DEFAULT_LAYOUT = ProfileLayout()
