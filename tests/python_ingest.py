"""An independent, row-by-row Python version of message validation and ingest.

Used only by the tests as a brute-force reference for the Spark jobs.
"""
import json, re, datetime as dt
from decimal import Decimal, ROUND_HALF_UP
import pyarrow.parquet as pq

STATUSES = ["Drizzle", "Rain", "Snow", "Freezing drizzle", "Freezing rain", "Graupel", "Hail"]
PAT = re.compile(r"^([0-9]{1,2})/([0-9]{1,2})-([0-9]{4})-([0-9]{1,2}):([0-9]{1,2})\Z")

def rc(name):
    raise ValueError(name)

def parse(v):
    try:
        return True, json.loads(bytes(v).decode("utf-8"), parse_constant=rc)
    except Exception:
        return False, None

def num(x):
    return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None

def txt(x):
    return x if isinstance(x, str) else None

def fit(x, q, lim):
    if x is None: return None, False
    d = Decimal(repr(x)).quantize(Decimal(q), ROUND_HALF_UP)
    return (None, True) if abs(d) > Decimal(lim) else (d, False)

def wire(s, fallback):
    if s is not None:
        m = PAT.match(s)
        if m:
            d, mo, y, h, mi = map(int, m.groups())
            try:
                return dt.datetime(y, mo, d, h, mi), False
            except ValueError:
                pass
    return fallback, True

def classify(folder):
    raw = pq.read_table(f"{folder}/raw_messages.parquet").to_pylist()
    seen = {}
    for r in raw:
        seen.setdefault(r["message_id"], r)
    out = {}
    for mid, r in seen.items():
        ok, o = parse(r["value"])
        if not ok:
            out[mid] = ("bad_json", None); continue
        o = o if isinstance(o, dict) else {}
        city, lat, lon = txt(o.get("city")), num(o.get("latitude")), num(o.get("longitude"))
        t, w, st, ut = num(o.get("temperature")), num(o.get("wind_speed")), txt(o.get("precipitation")), txt(o.get("updated_time"))
        if city is None: out[mid] = ("null_city", None); continue
        if len(city) > 100: out[mid] = ("long_city", None); continue
        if st is not None and st not in STATUSES: out[mid] = ("bad_status", None); continue
        (td, tov), (wd, wov) = fit(t, "0.01", "999.99"), fit(w, "0.01", "999.99")
        (ad, aov), (od, oov) = fit(lat, "0.000001", "999.999999"), fit(lon, "0.000001", "999.999999")
        if tov or wov or aov or oov: out[mid] = ("overflow", None); continue
        at, imp = wire(ut, r["received_at"])
        out[mid] = (None, dict(id=mid, city=city, lat=ad, lon=od, recorded_at=at, t=td, w=wd, st=st, imp=imp, received_at=r["received_at"]))
    return out

def ingest(folder):
    cls = classify(folder)
    city = pq.read_table(f"{folder}/city.parquet").to_pylist()
    ids = {c["name"]: c["id"] for c in city}
    mx = max((c["id"] for c in city), default=0)
    acc = sorted((v for r, v in cls.values() if r is None), key=lambda v: v["id"])
    new = {}
    for v in acc:
        if v["city"] not in ids and v["city"] not in new:
            new[v["city"]] = (v["id"], v["lat"], v["lon"])
    for i, (name, _) in enumerate(sorted(new.items(), key=lambda kv: kv[1][0])):
        ids[name] = mx + 1 + i
    rows = [(v["id"], ids[v["city"]], v["recorded_at"], v["t"], v["w"], v["st"], v["imp"], v["recorded_at"].date()) for v in acc]
    return cls, rows, new, ids
