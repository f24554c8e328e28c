"""Straightforward single-machine versions of the jobs, row by row in Python,
used to check the Spark jobs on small inputs."""

from __future__ import annotations

import datetime
import decimal
import hashlib
import json
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd

D = decimal.Decimal
STATUSES = {"1001", "1002", "1003", "1004", "1005", "1006"}


def load(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{root}/{name}.parquet")


def jsplit(s: str, d: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(d)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def parse_time(s, fmt="%Y-%m-%d %H:%M:%S"):
    if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", s):
        return None
    try:
        return datetime.datetime.strptime(s, fmt)
    except ValueError:
        return None


def parse_int(s):
    return int(s) if s is not None and re.fullmatch(r"[+-]?[0-9]+", s) else None


def parse_dec(s):
    if s is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
        return None
    return D(s).quantize(D("0.01"), rounding=decimal.ROUND_HALF_UP)


def order_line(line):
    """Typed fields of a valid order line, else None."""
    if line is None:
        return None
    f = jsplit(line, ",")
    if len(f) != 20:
        return None
    oid, uid, amt = parse_int(f[0]), parse_int(f[5]), parse_dec(f[3])
    ct = parse_time(f[10])
    if oid is None or uid is None or amt is None or f[4] not in STATUSES or ct is None:
        return None
    return {"order_id": oid, "consignee": f[1], "consignee_phone": f[2], "amount": amt, "status": f[4],
            "user_id": uid, "address": f[6], "comment": f[7], "trade_no": f[8], "description": f[9],
            "create_time": ct, "operate_time": parse_time(f[11]), "expire_time": parse_time(f[12]),
            "image_url": f[15], "province_id": parse_int(f[16]), "discount": parse_dec(f[17]),
            "original_amount": parse_dec(f[18]), "freight": parse_dec(f[19])}


def valid_orders(root) -> pd.DataFrame:
    feed = load(root, "order_feed")
    rows = []
    for seq, arrived, line in zip(feed.seq, feed.arrived_at, feed.line):
        o = order_line(line)
        if o is not None:
            rows.append({"seq": seq, "arrived_at": arrived, **o})
    return pd.DataFrame(rows)


# --- orders ---------------------------------------------------------------------------

def order_event_time(root):
    v = valid_orders(root)
    et = [max(c, o) if o is not None and not pd.isna(o) else c for c, o in zip(v.create_time, v.operate_time)]
    ms = [int((e - datetime.datetime(1970, 1, 1)).total_seconds() * 1000) for e in et]
    return pd.DataFrame({"seq": v.seq, "order_id": v.order_id, "status": v.status, "event_time": et, "event_ms": ms})


def order_routing(root):
    v = valid_orders(root)
    route = ["cancelled" if s == "1003" else "refunded" if s == "1006" else "main" for s in v.status]
    return pd.DataFrame({"seq": v.seq, "order_id": v.order_id, "status": v.status, "amount": v.amount,
                         "route": route})


def order_totals(root):
    feed = load(root, "order_feed")
    parsed = [order_line(l) for l in feed.line]
    valid = [p for p in parsed if p]
    return pd.DataFrame([{"n_rows": len(feed), "n_valid": len(valid), "n_rejects": len(feed) - len(valid),
                          "total_amount": sum((p["amount"] for p in valid), D("0.00"))}])


def order_revenue(root):
    v = valid_orders(root)
    r = v[~v.status.isin(["1003", "1005", "1006"])]
    return pd.DataFrame([{"total_amount": sum(r.amount, D("0.00")), "n_lines": len(r)}])


def order_refunds(root):
    v = valid_orders(root)
    r = v[v.status == "1006"]
    return pd.DataFrame([{"refund_amount": sum(r.amount, D("0.00")), "refund_count": len(r)}])


def order_stream_metrics(root):
    rev, ref = order_revenue(root).total_amount[0], order_refunds(root).refund_amount[0]
    return pd.DataFrame([{"metric_key": "totalprice", "value": f"{rev:.2f}"},
                         {"metric_key": "totalrefundordercount", "value": f"{ref:.2f}"}])


def status_frequency(root):
    v = valid_orders(root)
    return v.groupby("status").size().reset_index(name="n")


def province_revenue(root):
    v = valid_orders(root)
    r = v[~v.status.isin(["1003", "1005", "1006"])]
    out = defaultdict(lambda: [D("0.00"), 0])
    for p, a in zip(r.province_id, r.amount):
        k = None if p is None or pd.isna(p) else int(p)
        out[k][0] += a
        out[k][1] += 1
    return pd.DataFrame([{"province_id": k, "amount": a, "n_lines": n} for k, (a, n) in out.items()])


def daily_order_summary(root):
    v = valid_orders(root)
    out = defaultdict(lambda: [0, set(), D("0.00")])
    for c, s, o, a in zip(v.create_time, v.status, v.order_id, v.amount):
        k = (c.date(), s)
        out[k][0] += 1
        out[k][1].add(o)
        out[k][2] += a
    return pd.DataFrame([{"order_date": k[0], "status": k[1], "n_lines": n, "n_orders": len(ids), "amount": a}
                         for k, (n, ids, a) in out.items()])


def order_latest_state(root):
    v = valid_orders(root).sort_values("seq")
    n = v.groupby("order_id").size()
    last = v.groupby("order_id").tail(1)
    return pd.DataFrame({"order_id": last.order_id, "status": last.status, "amount": last.amount,
                         "user_id": last.user_id, "province_id": last.province_id,
                         "create_time": last.create_time, "operate_time": last.operate_time,
                         "last_seq": last.seq, "n_changes": last.order_id.map(n)})


def order_dedup_deliveries(root):
    feed = load(root, "order_feed").sort_values("seq")
    first = feed.groupby("line", sort=False).head(1)
    copies = feed.groupby("line").size()
    return pd.DataFrame({"seq": first.seq, "arrived_at": first.arrived_at, "line": first.line,
                         "copies": first.line.map(copies)})


def order_line_fingerprint(root):
    feed = load(root, "order_feed")
    return pd.DataFrame({"seq": feed.seq, "line": feed.line,
                         "line_md5": [hashlib.md5(l.encode("utf-8")).hexdigest() for l in feed.line]})


def orders_sorted_by_amount(root):
    v = valid_orders(root)
    v = v.assign(neg=[-a for a in v.amount]).sort_values(["neg", "seq"])
    return pd.DataFrame({"seq": v.seq, "order_id": v.order_id, "amount": v.amount,
                         "position": range(1, len(v) + 1)})


def order_payment_join(root):
    v = valid_orders(root)
    v = v[v.status == "1002"]
    p = load(root, "order_payments")
    bs = lambda t: pd.Timestamp(t).floor("3s")
    v = v.assign(batch_start=[bs(t) for t in v.arrived_at])
    p = p.assign(batch_start=[bs(t) for t in p.arrived_at])
    m = v.merge(p, on=["order_id", "batch_start"], suffixes=("_o", "_p"))
    return pd.DataFrame({"seq": m.seq, "payment_id": m.payment_id, "order_id": m.order_id,
                         "batch_start": m.batch_start, "order_amount": m.amount_o, "paid_amount": m.amount_p})


def payment_reconciliation(root):
    v = valid_orders(root).sort_values("seq")
    p = load(root, "order_payments")
    paid = set(v[v.status == "1002"].order_id)
    amount = dict(zip(v.order_id, v.amount))
    pays = defaultdict(list)
    for o, a in zip(p.order_id, p.amount):
        pays[o].append(a)
    rows = []
    for oid in paid | set(pays):
        oa = amount.get(oid)
        n = len(pays.get(oid, []))
        total = sum(pays[oid], D("0.00")) if n else None
        verdict = ("orphan" if oa is None else "unpaid" if n == 0 else "duplicate" if n > 1
                   else "mismatch" if total != oa else "ok")
        rows.append({"order_id": oid, "order_amount": oa, "n_payments": n, "paid_total": total, "verdict": verdict})
    return pd.DataFrame(rows)


# --- clicks ---------------------------------------------------------------------------------

def clicks(root):
    a = load(root, "user_visit_action")
    return a[a.click_product_id > -1]


def click_details(root):
    c = clicks(root)
    p, ci = load(root, "product_info"), load(root, "city_info")
    m = c.merge(p, left_on="click_product_id", right_on="product_id").merge(ci, on="city_id")
    return m[["action_id", "user_id", "action_time", "click_product_id", "product_name", "city_id", "city_name",
              "area"]]


def area_top_products(root):
    m = click_details(root)
    groups = defaultdict(Counter)
    for area, prod, city in zip(m.area, m.product_name, m.city_name):
        groups[(None if pd.isna(area) else area, prod)][city] += 1
    rows = []
    for (area, prod), cities in groups.items():
        total = sum(cities.values())
        top = sorted(cities.items(), key=lambda kv: (-kv[1], kv[0]))[:2]
        parts = [(c, n * 100 // total) for c, n in top]
        remark = ",".join(f"{c} {p}%" for c, p in parts)
        if len(cities) > 2:
            remark += f",其他 {100 - sum(p for _, p in parts)}%"
        rows.append({"area": area, "product_name": prod, "click_count": total, "city_remark": remark})
    df = pd.DataFrame(rows)
    ranks = []
    for r in df.itertuples():
        same = df[(df.area == r.area) | (df.area.isna() & (r.area is None))]
        ranks.append(1 + int((same.click_count > r.click_count).sum()))
    df["rank"] = ranks
    return df[df["rank"] <= 3]


def clicks_per_city_product(root):
    c = clicks(root)
    out = Counter((None if pd.isna(ci) else int(ci), int(p)) for ci, p in zip(c.city_id, c.click_product_id))
    return pd.DataFrame([{"city_id": k[0], "click_product_id": k[1], "clicks": n} for k, n in out.items()])


def product_click_lookup(root):
    c = Counter(clicks(root).click_product_id)
    p = load(root, "product_info")
    return pd.DataFrame({"product_id": p.product_id, "product_name": p.product_name,
                         "clicks": [c.get(i, 0) for i in p.product_id]})


def clicking_buyers(root):
    v = valid_orders(root)
    both = set(clicks(root).user_id) & set(v.user_id)
    return pd.DataFrame({"user_id": sorted(both)})


def click_trend(root):
    c = clicks(root)
    secs = []
    for t in c.action_time:
        d = parse_time(t)
        if d is not None:
            secs.append(int((d - datetime.datetime(1970, 1, 1)).total_seconds()))
    buckets = Counter(s // 10 * 10 for s in secs)
    last = max(buckets)
    rows = []
    for b in range(last - 50, last + 10, 10):
        t = datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=b)
        rows.append({"bucket_start": t, "xtime": t.strftime("%M:%S"), "yval": str(buckets.get(b, 0))})
    return pd.DataFrame(rows)


# --- sensors --------------------------------------------------------------------------------

def readings(root):
    return load(root, "sensor_readings").sort_values("seq")


def readings_by_sensor(root):
    r = readings(root)
    rows = []
    for sid, g in r.groupby("sensor_id"):
        vals = [t for t in g.temperature if not pd.isna(t)]
        nulls = [None] * int(g.temperature.isna().sum())
        rows.append({"sensor_id": sid, "temperatures": sorted(vals) + nulls, "n": len(g)})
    return pd.DataFrame(rows)


def distinct_readings(root):
    r = readings(root)
    out = {}
    for seq, sid, ts, t in zip(r.seq, r.sensor_id, r.ts, r.temperature):
        k = (sid, None if pd.isna(ts) else int(ts), None if pd.isna(t) else t)
        first, n = out.get(k, (seq, 0))
        out[k] = (min(first, seq), n + 1)
    return pd.DataFrame([{"first_seq": f, "sensor_id": k[0], "ts": k[1], "temperature": k[2], "copies": n}
                         for k, (f, n) in out.items()])


def sensor_hourly_stats(root):
    r = readings(root)
    r = r[r.ts.notna()]
    rows = []
    for (sid, h), g in r.groupby([r.sensor_id, (r.ts // 3600 * 3600)]):
        t = g.temperature.dropna()
        rows.append({"sensor_id": sid, "hour": datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=int(h)),
                     "n": len(g), "n_null": int(g.temperature.isna().sum()),
                     "min_temperature": t.min() if len(t) else None, "max_temperature": t.max() if len(t) else None,
                     "mean_temperature": t.mean() if len(t) else None})
    return pd.DataFrame(rows)


def sensor_sliding_window(root):
    r = readings(root)
    r = r[r.ts.notna()]
    out = defaultdict(list)
    for sid, ts, t in zip(r.sensor_id, r.ts, r.temperature):
        ts = int(ts)
        for s in (ts // 10 * 10, ts // 10 * 10 - 10):
            if s <= ts < s + 15:
                out[(sid, s)].append(t)
    return pd.DataFrame([{"sensor_id": k[0], "window_start": datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=k[1]),
                          "min_temperature": min((x for x in v if not pd.isna(x)), default=None), "n": len(v)}
                         for k, v in out.items()])


def sensor_daily_min_utc8(root):
    r = readings(root)
    r = r[r.ts.notna()]
    out = defaultdict(list)
    for sid, ts, t in zip(r.sensor_id, r.ts, r.temperature):
        s = (int(ts) + 8 * 3600) // 86400 * 86400 - 8 * 3600
        out[(sid, s)].append(t)
    rows = []
    for k, v in out.items():
        vals = [x for x in v if not pd.isna(x)]
        rows.append({"sensor_id": k[0], "window_start": datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=k[1]),
                     "min_temperature": min(vals, default=None), "max_temperature": max(vals, default=None),
                     "n": len(v)})
    return pd.DataFrame(rows)


def sensor_timer_fires(root):
    r = readings(root)
    r = r[r.ts.notna()]
    wm = r.ts.max()
    c = Counter((sid, int(ts) + 60) for sid, ts in zip(r.sensor_id, r.ts))
    return pd.DataFrame([{"sensor_id": k[0], "fire_at": k[1], "n_registrations": n} for k, n in c.items()
                         if k[1] <= wm])


def sensor_temperature_quantiles_ok(root, got: pd.DataFrame) -> None:
    r = readings(root)
    r = r[r.temperature.notna()]
    by = {sid: sorted(g.temperature) for sid, g in r.groupby("sensor_id")}
    assert set(got.sensor_id) == set(by)
    for row in got.itertuples():
        vals = by[row.sensor_id]
        n = len(vals)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in vals
            le = sum(1 for x in vals if x <= v)
            lt = sum(1 for x in vals if x < v)
            assert le >= q * n - 0.01 * n and lt <= q * n + 0.01 * n


def seeded_fold_total(root, n_buckets=2, seed=10.0):
    r = readings(root)
    t = r.temperature.dropna()
    return pd.DataFrame([{"total": float(t.sum()) + seed * (n_buckets + 1), "n": len(t)}])


def sensor_bucket_max_sum(root, n_buckets=2, seed=0.0):
    r = readings(root)
    r = r[r.temperature.notna()]
    per = r.groupby([r.sensor_id, r.seq % n_buckets]).temperature.max()
    out = defaultdict(float)
    for (sid, _), m in per.items():
        out[sid] += max(seed, m)
    return pd.DataFrame([{"sensor_id": k, "value": v} for k, v in out.items()])


# --- text and logs --------------------------------------------------------------------------

def word_count(root, keep_empty=True):
    tl = load(root, "text_lines")
    c = Counter()
    for line in tl.line:
        toks = jsplit(line, " ")
        c.update(t for t in toks if keep_empty or t != "")
    return pd.DataFrame([{"word": w, "n": n} for w, n in c.items()])


def top_words(root, n=10):
    wc = word_count(root, keep_empty=False)
    rows = sorted(zip(wc.word, wc.n), key=lambda kv: (-kv[1], [ord(ch) for ch in kv[0]]))[:n]
    return pd.DataFrame([{"position": i + 1, "word": w, "count": c} for i, (w, c) in enumerate(rows)])


def words_by_first_char(root):
    wc = word_count(root, keep_empty=False)
    out = defaultdict(lambda: [0, []])
    for w, n in zip(wc.word, wc.n):
        out[w[0]][0] += n
        out[w[0]][1].append(w)
    return pd.DataFrame([{"first_char": k, "n_tokens": n, "words": sorted(ws, key=lambda s: [ord(ch) for ch in s])}
                         for k, (n, ws) in out.items()])


def token_length_filter(root, min_length=8):
    tl = load(root, "text_lines")
    tl = tl[tl.source_file.str.startswith("wordlist/")]
    rows = []
    for lid, line in zip(tl.line_id, tl.line):
        for i, tok in enumerate(jsplit(line, "\t")):
            if len(tok) >= min_length:
                rows.append({"line_id": lid, "position": i + 1, "token": tok})
    return pd.DataFrame(rows, columns=["line_id", "position", "token"])


def whole_file_scan(root):
    tl = load(root, "text_lines").sort_values(["source_file", "line_no"])
    return pd.DataFrame([{"path": f, "content": "\n".join(g.line), "n_lines": len(g)}
                         for f, g in tl.groupby("source_file")])


def log_fields(root):
    log = load(root, "access_log")
    return [(lid, line, jsplit(line, " ")) for lid, line in zip(log.line_id, log.line)]


def log_urls(root):
    return pd.DataFrame([{"line_id": lid, "url": f[6]} for lid, _, f in log_fields(root) if len(f) >= 7])


def log_hourly_hits(root):
    c = Counter()
    for _, _, f in log_fields(root):
        if len(f) >= 4 and re.fullmatch(r"\d{2}/\d{2}/\d{4}:\d{2}:\d{2}:\d{2}", f[3]):
            try:
                datetime.datetime.strptime(f[3], "%d/%m/%Y:%H:%M:%S")
            except ValueError:
                continue
            c[f[3][11:13]] += 1
    return pd.DataFrame([{"hour": h, "hits": n} for h, n in c.items()])


def log_day_filter(root, day="12/01/2024"):
    return pd.DataFrame([{"line_id": lid, "line": line} for lid, line, f in log_fields(root)
                         if len(f) >= 4 and f[3].startswith(day)])


def top_urls(root, n=10):
    c = Counter(log_urls(root).url)
    rows = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:n]
    return pd.DataFrame([{"position": i + 1, "url": u, "hits": h} for i, (u, h) in enumerate(rows)])


# --- sale messages ---------------------------------------------------------------------------

def _obj(payload):
    try:
        v = json.loads(payload, parse_float=D, parse_int=D)
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, dict) else None


def _money(x):
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, D):
        return x.quantize(D("0.01"), rounding=decimal.ROUND_HALF_UP)
    if isinstance(x, str) and re.fullmatch(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*", x):
        return D(x.strip()).quantize(D("0.01"), rounding=decimal.ROUND_HALF_UP)
    return None


def _text(x):
    if x is None:
        return None
    if isinstance(x, str):
        return x
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, D):
        return str(x)
    return json.dumps(x, separators=(",", ":"))


def sale_objects(root):
    m = load(root, "sale_messages")
    return [(mid, o) for mid, o in ((mid, _obj(p)) for mid, p in zip(m.msg_id, m.payload)) if o is not None]


def json_province_price(root):
    return pd.DataFrame([{"msg_id": mid, "province": _text(o.get("province")), "totalprice": _money(o.get("totalprice"))}
                         for mid, o in sale_objects(root)])


def json_nested_time(root):
    rows = []
    for mid, o in sale_objects(root):
        d = o.get("data")
        if isinstance(d, str):
            d = _obj(d)
        rows.append({"msg_id": mid, "time": _text(d.get("time")) if isinstance(d, dict) else None})
    return pd.DataFrame(rows)


def json_first_item_price(root, index=0):
    rows = []
    for mid, o in sale_objects(root):
        d = o.get("data")
        p = None
        if isinstance(d, list) and len(d) > index and isinstance(d[index], dict):
            p = _money(d[index].get("totalprice"))
        rows.append({"msg_id": mid, "totalprice": p})
    return pd.DataFrame(rows)


def sale_items_exploded(root):
    rows = []
    for mid, o in sale_objects(root):
        d = o.get("data")
        if isinstance(d, list):
            for i, it in enumerate(d):
                if isinstance(it, dict):
                    rows.append({"msg_id": mid, "position": i, "province": _text(it.get("province")),
                                 "totalprice": _money(it.get("totalprice"))})
    return pd.DataFrame(rows)


def split_json_objects(root):
    m = load(root, "sale_messages")
    rows = []
    for mid, p in zip(m.msg_id, m.payload):
        for i, piece in enumerate(p.replace("},", "}\n").split("\n")):
            rows.append({"msg_id": mid, "piece_no": i + 1, "piece": piece})
    return pd.DataFrame(rows)


def flatten_mixed_tags(root):
    rows = []
    for mid, o in sale_objects(root):
        if "tags" not in o:
            continue
        tags = o["tags"]
        tags = tags if isinstance(tags, list) else [tags]
        flat = []
        for t in tags:
            flat.extend(t if isinstance(t, list) else [t])
        rows += [{"msg_id": mid, "position": i + 1, "tag": _text(t)} for i, t in enumerate(flat)]
    return pd.DataFrame(rows)


def monthly_region_sales(root):
    out = defaultdict(lambda: [D("0.00"), 0, 0, False])
    for _, o in sale_objects(root):
        region = o.get("region")
        if region is None:
            continue
        y, mo = o.get("year"), o.get("month")
        k = (_text(region), None if y is None else int(y), None if mo is None else int(mo))
        p = _money(o.get("totalprice"))
        out[k][1] += 1
        if p is not None:
            out[k][0] += p
            out[k][2] += 1
            out[k][3] = True
    return pd.DataFrame([{"region": k[0], "year": k[1], "month": k[2], "total": v[0] if v[3] else None,
                          "n": v[1], "n_priced": v[2]} for k, v in out.items()])


def province_sales(root, index=1):
    out = defaultdict(lambda: [D("0.00"), 0])
    for _, o in sale_objects(root):
        d = o.get("data")
        if isinstance(d, list) and len(d) > index and isinstance(d[index], dict):
            prov, p = d[index].get("province"), _money(d[index].get("totalprice"))
            if prov is not None and p is not None:
                out[_text(prov)][0] += p
                out[_text(prov)][1] += 1
    return pd.DataFrame([{"province": k, "total": v[0], "n": v[1]} for k, v in out.items()])


# --- users ------------------------------------------------------------------------------------

def user_rows(root):
    prof = load(root, "user_profiles")
    rows = []
    for lid, line in zip(prof.line_id, prof.line):
        try:
            o = json.loads(line)
        except ValueError:
            continue
        if isinstance(o, dict):
            rows.append({"line_id": lid, "user_id": o.get("user_id"), "username": o.get("username"),
                         "age": o.get("age"), "city_id": o.get("city_id"), "gender": o.get("gender")})
    return pd.DataFrame(rows)


def mean_user_age(root):
    ages = [a for a in user_rows(root).age if a is not None and not pd.isna(a)]
    if not ages:
        return pd.DataFrame([{"avg_age": None, "n": 0}])
    s = int(sum(ages))
    q = abs(s) // len(ages)
    return pd.DataFrame([{"avg_age": q if s >= 0 else -q, "n": len(ages)}])


def users_without_orders(root):
    u = user_rows(root)
    ids = set(valid_orders(root).user_id)
    keep = [not (uid in ids) for uid in u.user_id]
    return u[keep][["line_id", "user_id", "username"]]


def user_activity_cogroup(root):
    v = valid_orders(root)
    c = clicks(root)
    a, b = defaultdict(list), defaultdict(list)
    for u, o in zip(v.user_id, v.order_id):
        a[u].append(o)
    for u, p in zip(c.user_id, c.click_product_id):
        b[u].append(p)
    return pd.DataFrame([{"user_id": u, "order_ids": sorted(a.get(u, [])), "clicked_products": sorted(b.get(u, []))}
                         for u in set(a) | set(b)])


# --- line streams --------------------------------------------------------------------------

def _arrival_seconds(tl):
    return [int(pd.Timestamp(t).timestamp() // 1) for t in tl.arrived_at]


def line_counts(root):
    tl = load(root, "text_lines")
    return pd.DataFrame([{"line": l, "n": n} for l, n in Counter(tl.line).items()])


def line_window_counts(root, seconds):
    tl = load(root, "text_lines")
    c = Counter((s // seconds * seconds, l) for s, l in zip(_arrival_seconds(tl), tl.line))
    epoch = datetime.datetime(1970, 1, 1)
    return pd.DataFrame([{"window_start": epoch + datetime.timedelta(seconds=w),
                          "window_end": epoch + datetime.timedelta(seconds=w + seconds), "line": l, "n": n}
                         for (w, l), n in c.items()])


def line_window_counts_keep_zero(root, seconds=6):
    tl = load(root, "text_lines")
    secs = _arrival_seconds(tl)
    last = max(secs) // seconds
    c = Counter(l for s, l in zip(secs, tl.line) if s // seconds == last)
    return pd.DataFrame([{"line": l, "n": c.get(l, 0)} for l in set(tl.line)])


def observed_ingest_metrics(root):
    t = order_totals(root).iloc[0]
    feed = load(root, "order_feed")
    return pd.DataFrame([{"lines_read": t.n_rows, "lines_valid": t.n_valid, "lines_rejected": t.n_rejects,
                          "amount_valid": t.total_amount, "empty_lines": int((feed.line == "").sum())}])


def ingest_fanout(root):
    return load(root, "order_feed")[["seq", "line"]]


def sensor_state_profile(root):
    rows = []
    for sid, g in readings(root).groupby("sensor_id"):
        usable = g[np.isfinite(g.temperature.astype(float))]
        last = usable.iloc[-1] if len(usable) else None
        degrees = [{"degree": d, "n": n} for d, n in sorted(Counter(math.floor(t) for t in usable.temperature).items())]
        t = usable.temperature
        rows.append({"sensor_id": sid, "readings": len(g), "last_temperature": None if last is None else last.temperature,
                     "last_ts": None if last is None else last.ts, "list_length": len(usable), "degree_counts": degrees,
                     "sum_temperature": t.sum() if len(t) else None, "max_temperature": t.max(), "min_temperature": t.min()})
    return pd.DataFrame(rows)


# --- per-sensor sequences --------------------------------------------------------------------

def _valid_temps(root):
    r = readings(root)
    return r[r.temperature.notna()].copy()


def sensor_running_min_latest(root):
    v = _valid_temps(root)
    v["min_temperature"] = v.groupby("sensor_id").temperature.cummin()
    return v[["seq", "sensor_id", "ts", "min_temperature"]]


def sensor_running_min(root):
    v = _valid_temps(root)
    v["min_temperature"] = v.groupby("sensor_id").temperature.cummin()
    first = v.groupby("sensor_id").head(1).set_index("sensor_id").ts
    v["ts"] = v.sensor_id.map(first)
    return v[["seq", "sensor_id", "ts", "min_temperature"]]


def sensor_running_min_by(root):
    rows = []
    for sid, g in _valid_temps(root).groupby("sensor_id"):
        best = None
        for r in g.itertuples():
            if best is None or r.temperature < best[0]:
                best = (r.temperature, r.seq, r.ts)
            rows.append((r.seq, sid, best[1], best[2], best[0]))
    return pd.DataFrame(rows, columns=["seq", "sensor_id", "min_seq", "min_ts", "min_temperature"])


def rising_alerts(readings, interval=10):
    """Row by row: a due timer fires, a rise arms one, a fall disarms."""
    valid = readings[readings.ts.notna() & readings.temperature.notna()].sort_values("seq")
    last, timer, out = {}, {}, []
    for sensor, seq, ts, temperature in valid[["sensor_id", "seq", "ts", "temperature"]].itertuples(index=False):
        if sensor in timer and timer[sensor][1] + interval <= ts:
            out.append((sensor, *timer.pop(sensor)))
        if sensor in last and temperature > last[sensor]:
            timer.setdefault(sensor, (seq, ts))
        elif sensor in last and temperature < last[sensor]:
            timer.pop(sensor, None)
        last[sensor] = temperature
    out += [(sensor, seq, ts) for sensor, (seq, ts) in timer.items() if ts + interval <= valid.ts.max()]
    return pd.DataFrame([(*row, row[2] + interval) for row in out],
                        columns=["sensor_id", "armed_seq", "armed_at", "fired_at"])


def sensor_jump_alert(root):
    v = _valid_temps(root)
    v["prev_temperature"] = v.groupby("sensor_id").temperature.shift()
    return v[(v.temperature - v.prev_temperature).abs() > 10][["seq", "sensor_id", "prev_temperature", "temperature"]]


def _labelled(root):
    t = readings(root)
    t = t[t.ts.notna()].copy()
    t["wm"] = t.ts.cummax().shift() - 3
    t["ws"] = (t.ts // 15) * 15
    t["we"] = t.ws + 15
    t["late"] = t.wm.notna() & (t.wm >= t.we + 60)
    return t


def sensor_late_readings(root):
    t = _labelled(root)
    late = t[t.late]
    return pd.DataFrame({"seq": late.seq, "sensor_id": late.sensor_id, "ts": late.ts, "temperature": late.temperature,
                         "window_end": late.we.astype("int64"), "wm": late.wm.astype("int64")})


def sensor_window_min(root):
    t = _labelled(root)
    acc = t[~t.late]
    g = acc.groupby(["sensor_id", "ws"]).agg(min_temperature=("temperature", "min"), last_ts=("ts", "last"),
                                             n=("seq", "size")).reset_index()
    epoch = datetime.datetime(1970, 1, 1)
    g["window_start"] = [epoch + datetime.timedelta(seconds=int(w)) for w in g.ws]
    g["window_end"] = [epoch + datetime.timedelta(seconds=int(w) + 15) for w in g.ws]
    return g[["sensor_id", "window_start", "window_end", "min_temperature", "last_ts", "n"]]


def sensor_sessions(root):
    s = readings(root)
    s = s[s.ts.notna()].sort_values(["sensor_id", "ts", "seq"]).copy()
    s["prev"] = s.groupby("sensor_id").ts.shift()
    s["start"] = s.prev.isna() | (s.ts - s.prev > 10)
    s["sid"] = s.groupby("sensor_id").start.cumsum()
    g = s.groupby(["sensor_id", "sid"]).agg(first=("ts", "min"), last=("ts", "max"), n=("seq", "size"),
                                            min_temperature=("temperature", "min")).reset_index()
    epoch = datetime.datetime(1970, 1, 1)
    g["session_start"] = [epoch + datetime.timedelta(seconds=int(x)) for x in g["first"]]
    g["session_end"] = [epoch + datetime.timedelta(seconds=int(x) + 10) for x in g["last"]]
    return g[["sensor_id", "session_start", "session_end", "n", "min_temperature"]]


def readings_zip_sorted(root):
    z = readings(root)
    z = z[z.ts.notna()]
    a = list(z.sort_values("seq").seq)
    b = list(z.sort_values(["ts", "seq"]).seq)
    pos_b = {q: i + 1 for i, q in enumerate(b)}
    return pd.DataFrame({"position": range(1, len(a) + 1), "arrival_seq": a, "event_seq": b,
                         "displacement": [pos_b[q] - (i + 1) for i, q in enumerate(a)]})
