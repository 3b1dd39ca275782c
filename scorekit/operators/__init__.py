"""Composable DataFrame operators over evaluation tables."""
