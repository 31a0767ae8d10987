"""School networks (`rede`).

The codes form a hierarchy, not a flat dimension: aggregate codes overlap the atomic ones, so
summing across both double-counts pupils. Always filter to one level first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartilha.functions.text import matches_word

FEDERAL = "1"
STATE = "2"
MUNICIPAL = "3"
PRIVATE = "4"
ATOMIC_NETWORKS = (FEDERAL, STATE, MUNICIPAL, PRIVATE)

# Maps each aggregate code to the atomic networks it covers.
AGGREGATE_NETWORKS = {
    "0": (FEDERAL, STATE, MUNICIPAL, PRIVATE),
    "5": (STATE, MUNICIPAL),
    "6": (FEDERAL, STATE, MUNICIPAL),
}
NETWORKS_BY_CODE = {code: (code,) for code in ATOMIC_NETWORKS} | AGGREGATE_NETWORKS

# The aggregate for which the official indicator is published.
PUBLIC_CODE = "5"
PUBLIC_NETWORKS = AGGREGATE_NETWORKS[PUBLIC_CODE]

# Target reports identify networks by label instead of by code.
NETWORK_BY_LABEL = {
    "federal": FEDERAL,
    "estadual": STATE,
    "municipal": MUNICIPAL,
    "privada": PRIVATE,
}

# A state or national target with this label applies to every government-run network.
PUBLIC_LABEL = "Pública"
GOVERNMENT_NETWORKS = (FEDERAL, STATE, MUNICIPAL)


def decode_network(column: str) -> Column:
    """Map known labels to codes, ignoring case and padding. Leave other values unchanged."""
    codes = (
        F.when(matches_word(column, label), code)
        for label, code in NETWORK_BY_LABEL.items()
    )
    return F.coalesce(*codes, column)


def covering_codes(column: str) -> Column:
    """Return the array of codes covering an atomic network, its own included; null otherwise."""
    code_lists = [
        [code for code, networks in NETWORKS_BY_CODE.items() if network in networks]
        for network in ATOMIC_NETWORKS
    ]
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(ATOMIC_NETWORKS)), F.lit(code_lists)), column
    )


def coverage_bitmask(column: str) -> Column:
    """Return a bitmask of the atomic networks that a code covers, or null for unknown codes."""
    bitmasks = [
        sum(1 << ATOMIC_NETWORKS.index(network) for network in networks)
        for networks in NETWORKS_BY_CODE.values()
    ]
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(NETWORKS_BY_CODE)), F.lit(bitmasks)), column
    )


def applicable_networks(column: str) -> Column:
    """Return the array of result networks that a state or national target applies to.

    Exploding it turns "same network, or the public target of a government-run network" into a
    plain equi-join.
    """
    is_public = F.col(column) == PUBLIC_LABEL
    return F.when(is_public, F.lit([PUBLIC_LABEL, *GOVERNMENT_NETWORKS])).otherwise(
        F.array(column)
    )
