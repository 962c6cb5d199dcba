"""Test data builders, independent reference implementations and assertion helpers."""
