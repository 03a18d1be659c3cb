"""DataFrame transformations: player windows, features, floor, offers, reports, chat log."""
