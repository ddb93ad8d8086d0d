"""Analytics for rebalancing, demand, routes and the station network."""
