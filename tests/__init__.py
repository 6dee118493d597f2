"""Tests for sparklane."""

import pytest

pytest.register_assert_rewrite("tests.support")
