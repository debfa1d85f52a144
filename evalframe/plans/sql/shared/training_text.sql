${prompt} || trim(answer, ${white_space}) || end_marker
