"""Models trained on events and trips. Each is fitted on one DataFrame and can then be applied to another."""
