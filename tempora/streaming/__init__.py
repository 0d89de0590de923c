"""Stateful streaming operators: arrival-order and event-time joins, watermarks."""
