"""Models trained on the feeds: missed refills, demand, facility of origin and supply kits."""
