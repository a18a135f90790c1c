"""Client networks agree with Python's address parser."""

import ipaddress
from collections import Counter

from pyspark.sql import functions as F

from tests.rawlog import frame, row
from wafscope import reports as R
from wafscope.functions.networks import client_network

ADDRESSES = [
    "10.1.2.3", "255.0.0.255", "256.1.1.1", "1.2.3", "1.2.3.4.5", "01.2.3.4", "1.2.3.4.", "", "x", ":", "::", "::1", ":::1",
    "2001:DB8:0:2::7", "2001:0db8:0000:0002:0:0:0:1", "2001:db8::2:0:0:0:1", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7", "1:2:3:4:5:6:7::",
    "1:2:3:4:5:6:7:8::", "1::2::3", "::ffff:10.0.0.1", "1:2:3:4:5:6:10.0.0.1", "::ffff:10.0.0.256", "12345::", "g::1", "1:2:3::4:5", None,
]


def expected(text):
    try:
        address = ipaddress.ip_address(text)
    except ValueError:
        return None
    if address.version == 4:
        return text.rsplit(".", 1)[0] + ".0/24"
    return ":".join(f"{int(group, 16):x}" for group in address.exploded.split(":")[:4]) + "::/64"


def test_networks(spark):
    rows = spark.createDataFrame([(a,) for a in ADDRESSES], "address string")
    found = {r[0]: r[1] for r in rows.select("address", client_network(F.col("address"))).collect()}
    assert found == {a: expected(a) for a in ADDRESSES}


def test_the_longest_listed_network_counts(spark):
    listed = ["10.0.0.0/8", "10.1.2.3/16", "10.1.2.3/32", "10.1.0.0/16", "2001:db8::/32", "2001:DB8:0:1::/63", "::/0", "10.0.0.0/99", "x/8", "10.0.0.1"]
    ips = [
        "10.1.2.3", "10.1.2.4", "10.2.0.1", "11.0.0.1", "010.1.2.3", None, "", "2001:db8::1", "2001:0db8:0:1:0:0:0:5", "2001:db8:0:2::",
        "::ffff:10.1.2.3", "1::2::3", "1:2:3:4:5:6:7:8:9",
    ]
    networks = {ipaddress.ip_network(n, strict=False) for n in listed[:7]}

    def expected(ip):
        try:
            address = ipaddress.ip_address(ip)
        except ValueError:
            return None
        inside = [n for n in networks if n.version == address.version and address in n]
        best = max(inside, key=lambda n: n.prefixlen, default=None)
        return best and f"{best.network_address.exploded}/{best.prefixlen}"

    log = frame(spark, [row(ip=ip, action=action) for ip in ips for action in ("BLOCK", "ALLOW")])
    found = R.network_matches(spark, log, spark.createDataFrame([(n,) for n in listed], "network string")).collect()
    counts = Counter(expected(ip) for ip in ips)
    assert {r.network: (r.num_requests, r.blocked) for r in found} == {n: (2 * c, c) for n, c in counts.items()}
    none = R.network_matches(spark, log, spark.createDataFrame([], "network string")).collect()
    assert [tuple(r) for r in none] == [("BC", None, 2 * len(ips), len(ips))]
