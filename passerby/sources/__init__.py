"""Reading raw tables and loading new deliveries into the cleaned tables."""
