"""Load directory names, which encode metadata so readers can prune loads without opening them."""

from __future__ import annotations

import re
from collections.abc import Collection
from typing import NamedTuple
from urllib.parse import quote, unquote

_LOAD_NAME_PATTERN = re.compile(
    r"load=(\d+)(?:_([^_@]+)_([^_@]+))?(?:_id(-?\d+))?@(.*)"
)


class LoadName(NamedTuple):
    """A load directory name, e.g. ``load=00000007_2025-02-17_2025-02-19_id5210@monday``.

    Attributes:
        number: The load's sequence number, in publication order.
        label: The idempotency key that identifies the load on retry.
        days: The load's first and last date partitions, if known.
        last_id: An upper bound on the ids in this and all earlier loads, if known.
    """

    number: int
    label: str = ""
    days: tuple[str, str] | None = None
    last_id: int | None = None

    @classmethod
    def of(cls, path: str) -> LoadName:
        """Parse the last component of a load path."""
        number, min_day, max_day, last_id, label = _LOAD_NAME_PATTERN.fullmatch(
            path.rpartition("/")[2]
        ).groups()
        return cls(
            int(number),
            unquote(label),
            min_day and (min_day, max_day),
            last_id and int(last_id),
        )

    def __str__(self) -> str:
        id_part = () if self.last_id is None else (f"id{self.last_id}",)
        metadata = "_".join([f"{self.number:08d}", *(self.days or ()), *id_part])
        return f"load={metadata}@{quote(self.label, safe='')}"

    @property
    def only_day(self) -> str | None:
        """The load's date if it is known to cover a single day, otherwise None."""
        return self.days[0] if self.days and self.days[0] == self.days[1] else None

    def may_hold(self, days: Collection[str]) -> bool:
        """Return whether the load may contain rows for any of ``days``."""
        return not self.days or any(self.days[0] <= day <= self.days[1] for day in days)

    def may_reach(self, first_id: int) -> bool:
        """Return whether the load may contain ids greater than or equal to ``first_id``."""
        return self.last_id is None or self.last_id >= first_id
