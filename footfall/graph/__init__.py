"""Graph algorithms on the page navigation graph, with edges weighted by traffic."""
