"""Service catalog lookups by acronym. The catalog is configuration, so no join is needed."""

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, try_element_at

from indicator_mart.settings import Catalog


def is_in_catalog(acronym: Column, catalog: Catalog) -> Column:
    return acronym.isin([service.acronym for service in catalog])


def service_name(acronym: Column, catalog: Catalog) -> Column:
    return _map_lookup(
        acronym, {service.acronym: service.name for service in catalog}
    ).cast("string")


def preamble_rows(acronym: Column, catalog: Catalog) -> Column:
    return _map_lookup(
        acronym, {service.acronym: service.skiprows for service in catalog}
    ).cast("int")


def _map_lookup(key: Column, mapping: dict) -> Column:
    map_col = create_map(*(lit(part) for entry in mapping.items() for part in entry))
    return try_element_at(map_col, key)
