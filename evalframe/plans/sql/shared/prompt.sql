user_marker || ${user_content} || end_marker || model_marker
