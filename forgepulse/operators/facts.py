"""What landed responses say, as typed rows without their bodies.

Facts are read response by response, where each lies, and no two responses have to meet for it. So facts
of new responses can be added to those of earlier ones in any order: copies and superseded attempts are
told apart by ids when the facts are used.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame

from forgepulse.operators import discovery, normalize, registry
from forgepulse.operators.responses import newest_elements, read_log


@dataclass
class Facts:
    """One frame per kind of fact. ``log`` has every response; the others hold elements of bodies."""

    log: DataFrame
    daily: DataFrame
    paths: DataFrame
    referrers: DataFrame
    metadata: DataFrame
    forks: DataFrame
    objects: DataFrame
    listings: DataFrame

    def items(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


KINDS = tuple(f.name for f in fields(Facts))


def read_facts(landed: DataFrame) -> Facts:
    """The facts of ``landed``; each kind reads only the endpoints that have it."""
    return Facts(log=read_log(landed), daily=normalize.read_daily(landed), paths=normalize.read_snapshots(landed, "path"),
                 referrers=normalize.read_snapshots(landed, "referrer"), metadata=normalize.read_metadata(landed),
                 forks=normalize.read_forks(landed), objects=normalize.read_objects(landed),
                 listings=discovery.read_listings(landed).drop("raw_json"))


#: Kinds with short lists in every response, which are spread by repository.
SERIES = ("daily", "paths", "referrers")


def counted_facts(facts: Facts, partitions: int | None = None) -> Facts:
    """The elements of each request's counted response and the last object per listing and name; the log
    stays whole, since a repository is known from its first request on. Those in ``SERIES`` are spread by
    repository over ``partitions``, if given."""
    return Facts(log=facts.log, **{kind: newest_elements(getattr(facts, kind), partitions if kind in SERIES else None)
                                   for kind in KINDS[1:-1]},
                 listings=discovery.last_listed(discovery.kept_objects(facts.listings)))


def ranked_objects(counted: Facts) -> DataFrame:
    """Every repository object of counted facts with its rank."""
    return registry.ranked_objects(counted.objects, counted.listings)
