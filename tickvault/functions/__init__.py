"""Column expressions shared by the operators: identifiers, decimals and times."""

from tickvault.functions.values import (
    ASSET_PATTERN,
    HASH_PATTERN,
    MARKET_PATTERN,
    MAX_ASSET_ID,
    asset_from_bytes,
    asset_to_bytes,
    hex_from_bytes,
    hex_to_bytes,
    hour_start,
    hour_start_ns,
    idiv,
    ns_to_timestamp,
    parse_decimal,
    source_time,
    valid_asset,
    valid_hash,
    valid_market,
)

__all__ = [
    "ASSET_PATTERN",
    "HASH_PATTERN",
    "MARKET_PATTERN",
    "MAX_ASSET_ID",
    "asset_from_bytes",
    "asset_to_bytes",
    "hex_from_bytes",
    "hex_to_bytes",
    "hour_start",
    "hour_start_ns",
    "idiv",
    "ns_to_timestamp",
    "parse_decimal",
    "source_time",
    "valid_asset",
    "valid_hash",
    "valid_market",
]
