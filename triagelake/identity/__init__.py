"""Entity resolution for organisation codes and names, since the reports share no master reference table."""
