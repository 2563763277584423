"""Sources and sinks: declared log schemas, readers, stored batch tables and the outbox."""

from pulsewatch.sources.logs import (
    FEED_ACTIONS_SCHEMA,
    MESSAGE_ACTIONS_SCHEMA,
    METRIC_RULES_SCHEMA,
    SchemaMismatch,
    read_feed_actions,
    read_message_actions,
    read_metric_rules,
)

__all__ = [
    "FEED_ACTIONS_SCHEMA",
    "MESSAGE_ACTIONS_SCHEMA",
    "METRIC_RULES_SCHEMA",
    "SchemaMismatch",
    "read_feed_actions",
    "read_message_actions",
    "read_metric_rules",
]
