"""Generic DataFrame operators with no trip- or station-specific logic."""
