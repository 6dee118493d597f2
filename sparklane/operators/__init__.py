"""DataFrame transformations: general-purpose operators, plus one subpackage per domain."""
