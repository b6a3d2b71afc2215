"""Sources and sinks: the billing export reader and the message outbox."""

from costlens.sources.billing import (
    REQUIRED_FIELDS,
    BillingSchemaError,
    billing_scan,
    check_billing_schema,
    nested_projection,
    read_source,
)

__all__ = [
    "REQUIRED_FIELDS",
    "BillingSchemaError",
    "billing_scan",
    "check_billing_schema",
    "nested_projection",
    "read_source",
]
