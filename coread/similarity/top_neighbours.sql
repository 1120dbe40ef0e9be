SELECT book, pos, neighbour, n_shared, sim FROM recent_neighbours
