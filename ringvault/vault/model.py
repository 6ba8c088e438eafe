"""The Data Vault model: ten hubs, five links and seven satellites.

Hubs store business keys, links store the relationships between them, and satellites store the
attribute history of a hub or link. Every table is partitioned by ``load_date``.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringvault.functions.clock import period_year
from ringvault.functions.hashing import HASH_TYPE, hash_of
from ringvault.sources.catalog import BILLING, ISSUE, MDM, PAYMENT, TRAFFIC
from ringvault.sources.source import Source
from ringvault.storage.warehouse import Table

LOAD_METADATA_COLUMNS = {"record_source": "string", "load_date": "date"}


@dataclass(frozen=True)
class Hub:
    """A hub definition. ``key`` is the source column that holds the business key."""

    name: str
    key: str
    key_type: str = "string"

    @property
    def pk(self) -> str:
        return f"{self.name}_pk"

    @property
    def keys(self) -> tuple[str, ...]:
        return (self.key,)

    @property
    def parents(self) -> tuple[()]:
        return ()

    @property
    def table(self) -> Table:
        columns = {self.pk: HASH_TYPE, self.key: self.key_type}
        return Table(f"hub_{self.name}", columns | LOAD_METADATA_COLUMNS, "load_date")

    def hashes(self) -> dict[str, Column]:
        """Return the expression that computes the hash key from the business key."""
        return {self.pk: hash_of(self.key)}


@dataclass(frozen=True)
class Link:
    """The relationship between the hubs whose keys occur together in a row of ``source``."""

    source: Source
    pk: str
    hubs: tuple[Hub, ...]

    @property
    def name(self) -> str:
        return self.source.name

    @property
    def keys(self) -> tuple[str, ...]:
        return tuple(hub.key for hub in self.hubs)

    @property
    def parents(self) -> tuple[Hub, ...]:
        return self.hubs

    @property
    def hash_columns(self) -> dict[str, str]:
        return {entity.pk: HASH_TYPE for entity in (self, *self.hubs)}

    @property
    def table(self) -> Table:
        return Table(
            f"link_{self.name}", self.hash_columns | LOAD_METADATA_COLUMNS, "load_date"
        )

    def hashes(self) -> dict[str, Column]:
        """Return the expressions that compute the link and hub hash keys from the business keys."""
        return {entity.pk: hash_of(*entity.keys) for entity in (self, *self.hubs)}


@dataclass(frozen=True)
class Satellite:
    """The history of the ``payload`` columns of ``source`` for each key of ``parent``."""

    source: Source
    parent: Hub | Link
    payload: tuple[str, ...]

    @property
    def name(self) -> str:
        return self.parent.name

    @property
    def pk(self) -> str:
        return self.parent.pk

    @property
    def parents(self) -> tuple[Hub | Link]:
        return (self.parent,)

    @property
    def hashdiff(self) -> str:
        return f"{self.name}_hashdiff"

    @property
    def payload_can_recur(self) -> bool:
        """Whether a payload can recur in another year; false if it includes the event time."""
        return self.source.dated_by not in self.payload

    @property
    def by_period(self) -> bool:
        """Whether the parent references the billing period hub.

        If so, ``billing_year`` is denormalized into each row so that yearly reports scan less data.
        """
        return HUB_BILLING_PERIOD in self.parent.parents

    def derived(self) -> dict[str, Column]:
        """Return expressions for the derived columns that are not in the hashed layer."""
        return (
            {"billing_year": period_year(F.col("billing_period"))}
            if self.by_period
            else {}
        )

    @property
    def table(self) -> Table:
        column_types = self.source.typed_columns
        columns = {
            self.pk: HASH_TYPE,
            self.hashdiff: HASH_TYPE,
            **{name: column_types[name] for name in self.payload},
            "effective_from": column_types[self.source.dated_by],
            **({"billing_year": "int"} if self.by_period else {}),
        }
        return Table(f"sat_{self.name}", columns | LOAD_METADATA_COLUMNS, "load_date")


Entity = Hub | Link | Satellite

HUB_USER = Hub("user", "user_id", "bigint")
HUB_BILLING_PERIOD = Hub("billing_period", "billing_period")
HUB_SERVICE = Hub("service", "service")
HUB_TARIFF = Hub("tariff", "tariff")
HUB_LEGAL_TYPE = Hub("legal_type", "legal_type")
HUB_DISTRICT = Hub("district", "district")
HUB_BILLING_MODE = Hub("billing_mode", "billing_mode")
HUB_PAY_DOC_TYPE = Hub("pay_doc_type", "pay_doc_type")
HUB_ACCOUNT = Hub("account", "account")
HUB_DEVICE = Hub("device", "device_id")

LINK_BILLING = Link(
    BILLING, "billing_pk", (HUB_USER, HUB_BILLING_PERIOD, HUB_SERVICE, HUB_TARIFF)
)
LINK_ISSUE = Link(ISSUE, "issue_pk", (HUB_USER, HUB_SERVICE))
LINK_MDM = Link(
    MDM, "mdm_pk", (HUB_USER, HUB_LEGAL_TYPE, HUB_DISTRICT, HUB_BILLING_MODE)
)
LINK_PAYMENT = Link(
    PAYMENT, "pay_pk", (HUB_USER, HUB_PAY_DOC_TYPE, HUB_ACCOUNT, HUB_BILLING_PERIOD)
)
LINK_TRAFFIC = Link(TRAFFIC, "traffic_pk", (HUB_USER, HUB_DEVICE))

SAT_BILLING = Satellite(BILLING, LINK_BILLING, ("billing_sum",))
SAT_ISSUE = Satellite(
    ISSUE, LINK_ISSUE, ("start_time", "end_time", "title", "description")
)
SAT_MDM = Satellite(MDM, LINK_MDM, ("is_vip", "registered_at"))
SAT_PAYMENT = Satellite(PAYMENT, LINK_PAYMENT, ("pay_doc_num", "payment_sum"))
SAT_TRAFFIC = Satellite(
    TRAFFIC, LINK_TRAFFIC, ("time_stamp", "bytes_sent", "bytes_received")
)
SAT_USER = Satellite(PAYMENT, HUB_USER, ("phone",))
SAT_DEVICE = Satellite(TRAFFIC, HUB_DEVICE, ("device_ip_addr",))

LINKS = (LINK_BILLING, LINK_ISSUE, LINK_MDM, LINK_PAYMENT, LINK_TRAFFIC)
HUBS = tuple(dict.fromkeys(hub for link in LINKS for hub in link.hubs))
LINK_SATELLITES = (SAT_BILLING, SAT_ISSUE, SAT_MDM, SAT_PAYMENT, SAT_TRAFFIC)
HUB_SATELLITES = (SAT_USER, SAT_DEVICE)
SATELLITES = (*LINK_SATELLITES, *HUB_SATELLITES)
ENTITIES = (*HUBS, *LINKS, *SATELLITES)
VAULT_TABLES = tuple(entity.table for entity in ENTITIES)


def link_of(source: Source) -> Link:
    return next(link for link in LINKS if link.source == source)


def get_satellites(source: Source) -> list[Satellite]:
    return [satellite for satellite in SATELLITES if satellite.source == source]


def get_target_tables(source: Source) -> list[Table]:
    link = link_of(source)
    return [entity.table for entity in (*link.hubs, link, *get_satellites(source))]
