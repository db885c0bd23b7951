"""Generic DataFrame operators with no purchase- or card-specific logic."""
