"""Geography: state names, great-circle distance, bounding boxes."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The 27 Brazilian state codes and their names (accents dropped).
STATE_NAMES = {
    "AC": "Acre", "AL": "Alagoas", "AP": "Amapa", "AM": "Amazonas",
    "BA": "Bahia", "CE": "Ceara", "DF": "Distrito Federal", "ES": "Espirito Santo",
    "GO": "Goias", "MA": "Maranhao", "MT": "Mato Grosso", "MS": "Mato Grosso do Sul",
    "MG": "Minas Gerais", "PA": "Para", "PB": "Paraiba", "PR": "Parana",
    "PE": "Pernambuco", "PI": "Piaui", "RJ": "Rio de Janeiro", "RN": "Rio Grande do Norte",
    "RS": "Rio Grande do Sul", "RO": "Rondonia", "RR": "Roraima", "SC": "Santa Catarina",
    "SP": "Sao Paulo", "SE": "Sergipe", "TO": "Tocantins",
}

# Plausible coordinates for the country: (lat_min, lat_max, lng_min, lng_max).
BRAZIL_BOX = (-35.0, 6.0, -75.0, -30.0)

EARTH_RADIUS_KM = 6371.0


def state_name(code: Column | str, names: dict[str, str] = STATE_NAMES) -> Column:
    """Look a state code up in a literal map; an unknown code gives NULL."""
    code = F.col(code) if isinstance(code, str) else code
    mapping = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    return F.try_element_at(mapping, code)


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def inside_box(lat: Column, lng: Column, box: tuple[float, float, float, float] = BRAZIL_BOX) -> Column:
    """True when both coordinates lie in the box, ends included; NULL if either is NULL."""
    lat_min, lat_max, lng_min, lng_max = box
    return lat.between(lat_min, lat_max) & lng.between(lng_min, lng_max)
