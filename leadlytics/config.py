"""Business settings shared by all operators.

Nothing in the library reads the wall clock: reports that speak of "today" take
``as_of`` from the configuration or from an argument.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Config:
    # Report clock: stored times are read on this fixed offset (+05:30).
    report_offset_minutes: int = 330

    # Site host names.
    saas_site: str = "product.example.com"
    saas_app_site: str = "app.product.example.com"
    community_site: str = "product.example.org"
    studio_site: str = "studio.example.net"

    # Private and loopback IPv4 ranges whose traffic is dropped at the gate,
    # as (first address, prefix length).
    private_ranges: tuple[tuple[str, int], ...] = (
        ("10.0.0.0", 8),
        ("172.16.0.0", 12),
        ("192.168.0.0", 16),
        ("127.0.0.0", 8),
    )

    # Plan classes.
    free_plan_names: tuple[str, ...] = ("Free", "Free Trial Expired")
    free_tier_name: str = "Free"
    expired_plan_id: int = 13
    classic_paid_plan_ids: tuple[int, ...] = (5, 10, 12)

    # Placeholder identity sent by anonymous form posts.
    anonymous_name: str = "anonymous"
    anonymous_email: str = "anonymous@example.com"

    # Self-hosted product marker in form posts.
    self_hosted_ostype: str = "os"

    # Page written into a user's history when a logged-in user submits a form.
    login_page_url: str = "https://product.example.com/login"

    # Digest sites and "today" for day-bound reports, on the stored clock.
    as_of: str = "2024-12-31 12:00:00"

    extra_home_hosts: tuple[str, ...] = field(default_factory=tuple)

    @property
    def sites(self) -> tuple[str, ...]:
        return (self.saas_site, self.saas_app_site, self.community_site, self.studio_site)

    @property
    def saas_group(self) -> tuple[str, ...]:
        return (self.saas_site, self.saas_app_site)

    @property
    def home_hosts(self) -> tuple[str, ...]:
        return self.sites + tuple(self.extra_home_hosts)


DEFAULT_CONFIG = Config()
