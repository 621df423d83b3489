"""Identity resolution for people registered under multiple customer ids."""
