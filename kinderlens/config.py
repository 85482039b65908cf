"""Report parameters.

Every literal the reports compare against is a parameter with the default the
service uses. Nothing here reads the clock: the run date is always passed in,
or resolved from the data (the latest filed day of the activity log).
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


# Order-item statuses that count as accepted orders, in the shop's own wording:
# preparing goods, preparing shipment, in transit, delivered, partly refunded.
ACCEPTED_ITEM_STATUSES = ("상품 준비중", "배송 준비중", "배송중", "배송 완료", "부분 환불")


@dataclass(frozen=True)
class ReportSettings:
    """Parameters shared by the reports.

    home_country      alpha2 code of the service's home market
    foreign_label     bucket label of every center outside the home market
    content_menus     menus whose ``content_action`` makes a center active
    content_action    the action that counts as creating content
    max_centers       cap on active centers per day (``None`` lifts it)
    ios_push_type     push type of iOS devices; every other type is android
    vat_divisor       divisor that removes VAT from gross money amounts
    item_statuses     accepted order-item statuses
    broadcast_rows    largest key set that is ever shipped to every executor
    """

    home_country: str = "KR"
    foreign_label: str = "not_kr"
    content_menus: tuple[str, ...] = ("report", "album", "notice")
    content_action: str = "create"
    max_centers: int | None = 50000
    ios_push_type: str = "apns"
    vat_divisor: Decimal = Decimal("1.1")
    item_statuses: tuple[str, ...] = ACCEPTED_ITEM_STATUSES
    broadcast_rows: int = 1_000_000

    def with_cap(self, max_centers: int | None) -> "ReportSettings":
        return ReportSettings(
            home_country=self.home_country,
            foreign_label=self.foreign_label,
            content_menus=self.content_menus,
            content_action=self.content_action,
            max_centers=max_centers,
            ios_push_type=self.ios_push_type,
            vat_divisor=self.vat_divisor,
            item_statuses=self.item_statuses,
            broadcast_rows=self.broadcast_rows,
        )


DEFAULTS = ReportSettings()

# Report names under which the monthly snapshots are published.
PUBLISHED_REPORTS = ("user_count", "center_count", "active_center", "active_user", "device_ver")

# User types whose newcomers are followed for leaving.
COHORT_TYPES = ("teacher", "parent")
