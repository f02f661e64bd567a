"""Generic DataFrame operators; none of them knows about hiring."""
