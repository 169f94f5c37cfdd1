"""Approximate aggregations using bounded-size sketches, for metrics too expensive to routinely compute exactly."""
