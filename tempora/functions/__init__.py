"""Column expressions: currency conversion, string checks, UTC time helpers."""
