"""Greedy allocation within one area, limited to transfers that do not depend on other areas.

This module has no imports from the package, so it can be shipped to executors on its own.
"""

import heapq
import sys
from collections import defaultdict

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_allocations(
    members: pa.Table, links: pa.Table, output_schema: pa.Schema
) -> pa.Table:
    """Return the transfers that can be resolved locally, followed by the members still pending.

    Each site's supply and demand queues are ordered by member ID, so a link's next candidate pair
    is the queue head at each endpoint. A link to a site outside the area blocks its local endpoint,
    and a link with one blocked endpoint blocks the other. Because queue heads only advance, no pair
    deferred to a later iteration could have preceded one resolved here.
    """
    queues = defaultdict(list)
    blocked = set()
    transfers = []
    for member in members.sort_by([("member", "descending")]).to_pylist():
        queues[tuple(member["site"]), member["balance"] > 0].append(member)
    candidates = sorted(
        (
            row["distance"],
            row["giver"],
            row["taker"],
            tuple(row["site"]),
            tuple(row["to_site"]),
        )
        for row in links.to_pylist()
    )
    while candidates:
        distance, *candidate_ids, site, to_site = heapq.heappop(candidates)
        endpoints = [(site, True), (to_site, False)]
        if any(queues.get(endpoint) == [] for endpoint in endpoints):
            continue
        head_ids = [
            queues[endpoint][-1]["member"] if endpoint in queues else member_id
            for endpoint, member_id in zip(endpoints, candidate_ids, strict=True)
        ]
        if head_ids == candidate_ids:
            if not all(
                endpoint in queues and endpoint not in blocked for endpoint in endpoints
            ):
                blocked.update(endpoints)
                continue
            transfers.append(_allocate_transfer(*map(queues.get, endpoints), distance))
        heapq.heappush(candidates, (distance, *head_ids, site, to_site))
    pending = [member for endpoint in blocked for member in queues.get(endpoint, ())]
    return pa.Table.from_pylist(transfers + pending, output_schema)


def _allocate_transfer(
    supply_queue: list[dict], demand_queue: list[dict], distance: int
) -> dict:
    giver, taker = supply_queue[-1], demand_queue[-1]
    amount = min(giver["balance"], -taker["balance"])
    for queue, delta in ((supply_queue, -amount), (demand_queue, amount)):
        queue[-1]["balance"] += delta
        if not queue[-1]["balance"]:
            queue.pop()
    return {**giver, "taker": taker["member"], "amount": amount, "distance": distance}
