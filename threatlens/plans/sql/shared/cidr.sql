printf('%d.%d.%d.%d/%d', first_address >> 24, (first_address >> 16) % 256, (first_address >> 8) % 256,
       first_address % 256, prefix_length)
